"""Tests for the corpus operators. All texts, addresses, numbers and chats in these tests are synthetic."""

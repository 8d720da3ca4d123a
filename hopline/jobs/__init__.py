"""Restartable batch jobs that write their results into an output folder."""

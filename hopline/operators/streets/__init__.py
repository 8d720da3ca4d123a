"""Street graph construction, cleaning and search. Each place has its own graph."""

"""Generic table operators: list explosion, latest-per-key, ids, checks."""

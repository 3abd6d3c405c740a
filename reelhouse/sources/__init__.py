"""Reading raw feeds and CSV exports; writing tables."""

"""Data quality checks and repairs for the catalogue and its feeds."""

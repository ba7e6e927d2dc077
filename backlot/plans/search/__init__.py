"""Single and bulk search queries over the catalogue."""

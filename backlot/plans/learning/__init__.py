"""Models that replace the fixed defaults, each evaluated on held-out movies."""

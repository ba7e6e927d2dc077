"""Reports on movies, studios and executives."""

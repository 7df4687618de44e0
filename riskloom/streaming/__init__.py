"""streaming of riskloom."""

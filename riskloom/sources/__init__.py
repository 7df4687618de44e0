"""sources of riskloom."""

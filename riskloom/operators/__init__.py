"""operators of riskloom."""

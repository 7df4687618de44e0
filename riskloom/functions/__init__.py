"""functions of riskloom."""

"""plans of riskloom."""

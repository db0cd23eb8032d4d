"""Table builds and queries of the order warehouse, as DataFrame functions."""

"""Tools for evaluating and improving movie record linkage."""

"""DataFrame operators that need more than one column expression."""

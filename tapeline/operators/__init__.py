"""DataFrame operators of the trade domain."""

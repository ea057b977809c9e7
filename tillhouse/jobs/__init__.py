"""Jobs that read tables from a lake and write their results back to it."""

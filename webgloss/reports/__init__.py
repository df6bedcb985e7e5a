"""Reports built by joining annotations onto the host and URL indexes."""

"""Column expressions for building host and URL keys and parsing raw text formats."""

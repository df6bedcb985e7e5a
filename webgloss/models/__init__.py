"""Models that extend manually curated annotations to unlabelled hosts."""

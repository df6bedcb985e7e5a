"""Generic operators for indexes and annotations: joins, merges, lookups and graph traversals."""

"""Queries defined by YAML specs: an index, the annotations to join onto it, and an action."""

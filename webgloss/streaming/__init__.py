"""Streaming jobs that incrementally update annotations and annotated captures as files arrive.

Each job processes the files that have arrived since its last run with the same ``output``, and
returns the stored result. The underlying ``start_`` functions can also run indefinitely. Late data
is never dropped, and rows are written exactly once even if a run is interrupted.
"""

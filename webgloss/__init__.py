"""Build host and URL annotations, join them to a web crawl index, and query the result."""

from webgloss.operators.annotate import annotate
from webgloss.operators.merge import MergeInput, merge
from webgloss.plans.runner import run_query
from webgloss.session import build_session

__all__ = ["MergeInput", "annotate", "build_session", "merge", "run_query"]

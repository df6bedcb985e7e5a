"""CLI entry point for ``python -m webgloss``."""

from webgloss.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""CLI entry point for ``python -m orderloom`` and ``spark-submit``."""

from orderloom.cli import main

main()

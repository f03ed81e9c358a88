"""CLI entry point for `python -m nichemap` and `spark-submit nichemap/__main__.py`."""

from nichemap.cli import main

main()

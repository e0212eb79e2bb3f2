"""CLI entry point. Run with `python -m plimsoll`, or pass this file to `spark-submit`."""

from plimsoll.cli import main

main()

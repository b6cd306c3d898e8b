"""Command-line entry point: ``python -m stormcell``."""

from stormcell.cli import main

main()

"""CLI entry point for ``python -m pitchlake``."""

from pitchlake.cli import main

main()

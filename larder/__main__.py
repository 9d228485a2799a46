"""Command-line entry point: ``python -m larder --help``."""

from larder.cli import main

main()

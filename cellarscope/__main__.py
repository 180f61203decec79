"""CLI entry point for ``python -m cellarscope``."""

from cellarscope.cli import main

main()

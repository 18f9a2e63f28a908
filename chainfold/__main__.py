"""Entry point for ``python -m chainfold``."""

from chainfold.cli import main

main()

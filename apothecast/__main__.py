"""Entry point for ``python -m apothecast``."""

from apothecast.cli import main

main()

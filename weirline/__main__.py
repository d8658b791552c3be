"""Entry point for ``python -m weirline``."""

from weirline.cli import main

main()

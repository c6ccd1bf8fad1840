"""CLI entry point for `python -m cursus` and spark-submit."""

import sys

from cursus.cli import main

if __name__ == "__main__":
    sys.exit(main())

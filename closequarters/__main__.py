"""CLI entry point for ``python -m closequarters`` and ``spark-submit closequarters/__main__.py``."""

import sys

from closequarters.cli import main

if __name__ == "__main__":
    sys.exit(main())

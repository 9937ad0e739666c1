"""CLI entry point for ``python -m pairsignal`` and ``spark-submit``."""

import sys

from pairsignal.cli import main

if __name__ == "__main__":
    sys.exit(main())

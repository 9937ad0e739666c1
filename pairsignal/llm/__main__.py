"""Entry point for running the corpus jobs with ``python -m pairsignal.llm``."""

import sys

from pairsignal.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for `python -m stemhouse` and spark-submit."""

import sys

from stemhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m shopledger`` and ``spark-submit``."""

import sys

from shopledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m careops`` and ``spark-submit``."""

import sys

from careops.cli import main

if __name__ == "__main__":
    sys.exit(main())

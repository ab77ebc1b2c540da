"""CLI entry point, also used as the application script for ``spark-submit``."""

import sys

from modelyard.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for the corpus jobs: ``python -m modelyard.llm <job> --data <folder>``."""

import sys

from modelyard.cli import main
from modelyard.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))

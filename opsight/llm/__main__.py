"""Command-line entry point for the corpus queries: `python -m opsight.llm`."""

import sys

from opsight.cli import main
from opsight.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))

"""Entry point for `python -m opsight` and for spark-submit."""

import sys

from opsight.cli import main

sys.exit(main())

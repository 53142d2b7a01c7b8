"""Entry point for `python -m aeromart` and spark-submit."""

import sys

from aeromart.cli import main

sys.exit(main())

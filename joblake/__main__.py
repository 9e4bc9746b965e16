"""CLI entry point. Run `python -m joblake`, or pass this file to spark-submit."""

import sys

from joblake.cli import main

sys.exit(main())

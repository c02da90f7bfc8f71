"""Entry point for running the CLI with ``python -m vitalstrata`` or ``spark-submit``."""

import sys

from vitalstrata.cli import main

sys.exit(main())

"""CLI entry point for ``python -m tendermill`` and ``spark-submit``."""

import sys

from tendermill.cli import main

sys.exit(main())

"""CLI entry point. Run ``python -m stumpline``, or pass this file to ``spark-submit``."""

import sys

from stumpline.cli import main

sys.exit(main())

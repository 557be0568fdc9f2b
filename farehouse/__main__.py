"""CLI entry point. Run with ``python -m farehouse`` or pass this file to ``spark-submit``."""

import sys

from farehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())

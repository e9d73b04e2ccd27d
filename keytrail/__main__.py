"""Entry point for ``python -m keytrail`` and for ``spark-submit``."""

import sys

from keytrail.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m placemill`` and ``spark-submit``."""

import sys

from placemill.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m floodgauge`` and for ``spark-submit``."""

import sys

from floodgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m slotcast``; can also be passed to ``spark-submit``."""

import sys

from slotcast.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m peermart`` and ``spark-submit``."""

import sys

from peermart.cli import main

if __name__ == "__main__":
    sys.exit(main())

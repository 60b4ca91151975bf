"""Entry point for ``python -m markledger`` and ``spark-submit``."""

import sys

from markledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

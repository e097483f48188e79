"""Entry point for ``python -m firmatlas`` and ``spark-submit``."""

import sys

from firmatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())

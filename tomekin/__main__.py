"""Entry point for ``python -m tomekin`` and ``spark-submit``."""

import sys

from tomekin.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m reelatlas`` and ``spark-submit``."""

import sys

from reelatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())

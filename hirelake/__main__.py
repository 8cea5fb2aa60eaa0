"""Entry point for ``python -m hirelake`` and ``spark-submit``."""

import sys

from hirelake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for `python -m hygrolake` and `spark-submit`."""

import sys

from hygrolake.cli import main

if __name__ == "__main__":
    sys.exit(main())

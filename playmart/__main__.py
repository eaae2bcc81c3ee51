"""Run a job with ``python -m playmart``, or by passing this file to ``spark-submit``."""

import sys

from playmart.cli import main

if __name__ == "__main__":
    sys.exit(main())

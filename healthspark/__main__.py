"""Entry point for ``python -m healthspark`` and for ``spark-submit``."""

import sys

from healthspark.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""The entry point for ``python -m recordflow`` and for ``spark-submit``."""

import sys

from recordflow.cli import main

sys.exit(main())

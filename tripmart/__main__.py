"""CLI entry point for ``python -m tripmart`` and ``spark-submit tripmart/__main__.py``."""

import sys

from tripmart.cli import main

sys.exit(main())

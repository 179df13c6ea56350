"""Entry point for ``python -m wikilake`` and for ``spark-submit``."""

import sys

from wikilake.cli import main

sys.exit(main())

"""Entry point for ``python -m region_risk`` and for ``spark-submit``."""

import sys

from region_risk.cli import main

sys.exit(main())

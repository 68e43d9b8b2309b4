"""Entry point for ``python -m delaycast`` and ``spark-submit``."""

import sys

from delaycast.cli import main

sys.exit(main())

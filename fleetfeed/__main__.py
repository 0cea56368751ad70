"""Entry point for `python -m fleetfeed` and spark-submit."""

import sys

from fleetfeed.cli import main

sys.exit(main())

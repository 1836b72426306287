"""Run the feedlens command line."""

import sys

from feedlens.cli import main

sys.exit(main())

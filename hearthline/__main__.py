"""Run the command line with ``python -m hearthline``."""

import sys

from hearthline.cli import main

sys.exit(main())

"""Run a job: ``python -m shelfmart <job> ...``."""

import sys

from shelfmart.cli import main

if __name__ == "__main__":
    sys.exit(main())

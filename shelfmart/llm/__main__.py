"""Run a job: ``python -m shelfmart.llm <job> ...``."""

import sys

from shelfmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

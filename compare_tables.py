"""Compare two Parquet tables from the command line; see README.md for the options."""

import sys

from tablediff.plans.command_line import main

if __name__ == "__main__":
    sys.exit(main())

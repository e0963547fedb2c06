"""The command line of the corpus reports: ``python -m shelfmatch.llm REPORT DATA_DIR``."""

from shelfmatch import cli
from shelfmatch.llm.queries import reports

if __name__ == "__main__":
    cli.main(offered=reports())

"""Entry point for ``python -m shelfmatch`` and ``spark-submit``."""

from shelfmatch.cli import main

if __name__ == "__main__":
    main()

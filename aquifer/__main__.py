"""CLI entry point for ``python -m aquifer`` and ``spark-submit``."""

from aquifer.cli import main

if __name__ == "__main__":
    main()

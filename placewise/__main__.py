"""CLI entry point for `python -m placewise` and `spark-submit`."""

from placewise.cli import main

if __name__ == "__main__":
    main()

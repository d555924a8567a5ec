"""CLI entry point for `python -m boxwatch` and `spark-submit`."""

from boxwatch.cli import main

if __name__ == "__main__":
    main()

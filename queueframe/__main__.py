"""CLI entry point for `python -m queueframe` and `spark-submit`."""

from queueframe.cli import main

if __name__ == "__main__":
    main()

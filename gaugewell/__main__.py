"""CLI entry point for `python -m gaugewell` and `spark-submit`."""

from gaugewell.cli import main

if __name__ == "__main__":
    main()

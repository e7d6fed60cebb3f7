"""CLI entry point for ``python -m feedtide`` and spark-submit."""

from feedtide.cli import main

if __name__ == "__main__":
    main()

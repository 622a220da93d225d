"""CLI entry point for ``python -m marketsignals`` and ``spark-submit``."""

from marketsignals.cli import main

if __name__ == "__main__":
    main()

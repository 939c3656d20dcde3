"""CLI entry point for ``python -m ratevault`` and ``spark-submit``."""

from ratevault.cli import main

if __name__ == "__main__":
    main()

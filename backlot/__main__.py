"""CLI entry point for ``python -m backlot`` and ``spark-submit``."""

from backlot.cli import main

if __name__ == "__main__":
    main()

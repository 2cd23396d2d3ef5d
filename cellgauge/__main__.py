"""CLI entry point for ``python -m cellgauge`` and ``spark-submit``."""

from cellgauge.cli import main

if __name__ == "__main__":
    main()

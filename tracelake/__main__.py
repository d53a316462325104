"""CLI entry point for ``python -m tracelake`` and ``spark-submit``."""

from tracelake.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m portcullis`` and ``spark-submit``."""

from portcullis.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point. Run as ``python -m marketbars``, or pass this file to ``spark-submit``."""

from marketbars.cli import main

if __name__ == "__main__":
    main()

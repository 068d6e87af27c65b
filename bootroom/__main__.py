"""CLI entry point. Run ``python -m bootroom`` or pass this file to ``spark-submit``."""

from bootroom.cli import main

if __name__ == "__main__":
    main()

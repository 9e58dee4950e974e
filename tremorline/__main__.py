"""CLI entry point: run ``python -m tremorline --help`` or pass this file to ``spark-submit``."""

from tremorline.cli import main

if __name__ == "__main__":
    main()

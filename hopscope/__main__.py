"""CLI entry point for ``python -m hopscope`` and ``spark-submit``."""

from hopscope.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for the corpus queries: ``python -m hopscope.llm QUERY DATA_DIR [options]``."""

from hopscope.cli import main
from hopscope.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})

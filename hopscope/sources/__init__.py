"""Table definitions, readers for raw files, and the Parquet store that jobs write to."""

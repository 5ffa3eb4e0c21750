"""Quickly simulate the many small writes that hours of streaming leave in a store."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hopscope.sources.spans import Span
from hopscope.sources.store import Table, get_index_shard


def append_rows_individually(table: Table, df: DataFrame) -> None:
    """Write each row of ``df`` to a local table as if by a separate ``Table.append`` call."""
    spec, df = table.spec, table.spec.conform(df)
    rows_with_stats = (
        df.groupBy(*df.columns).agg(*spec.span_measures(spec.columns)).toArrow()
    )
    file_data = rows_with_stats.select(
        [name for name in df.columns if name not in spec.levels]
    )
    for index, row in enumerate(rows_with_stats.to_pylist()):
        write_path_parts = (
            get_index_shard(row["last_us"]),
            f"write=aged_{index}~{Span.of(row)}",
        )
        partition_dir = Path(
            table.path,
            *write_path_parts,
            *(f"{name}={row[name]}" for name in spec.levels),
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(file_data.slice(index, 1), partition_dir / "part-0.parquet")

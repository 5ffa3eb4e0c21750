"""An incrementally aggregated table that stays fast to read as a recurring job appends to it."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopscope.sources.files import Folder
from hopscope.sources.store import create_empty_df
from hopscope.sources.tables import to_ddl


class RunningTotal:
    """A running total of numbered batches, stored as a Fenwick tree of immutable Parquet folders.

    Every second folder also includes the previous batch, every fourth the previous three, and so
    on. After n batches, a read therefore opens at most log2(n) + 2 folders, and no row has been
    written more times than that. ``aggregate_fn`` combines the rows of multiple batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        aggregate_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = columns
        self._add_up = aggregate_fn

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.exists(str(batch_id))

    def after(self, batch_id: int) -> DataFrame:
        """Return the total of batches 1 to ``batch_id``, plus any initial state (batch 0)."""
        return self._add_up(
            self._read([*_fenwick_indices(batch_id), *filter(self.has, [0])])
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Commit the batch that follows ``batch_id - 1``. This is a no-op if already committed."""
        self.prepare(batch_id, df)()

    def prepare(self, batch_id: int, df: DataFrame) -> Callable[[], None]:
        """Stage the batch and return a callback that commits it with a single rename."""
        if self.has(batch_id):
            return lambda: None
        previous_df = self._read(
            [
                index
                for index in _fenwick_indices(batch_id - 1)
                if index > batch_id & (batch_id - 1)
            ]
        )
        staging_dir = f"_{uuid.uuid4().hex}"
        total_df = self._add_up(df.select(*self._columns).unionByName(previous_df))
        total_df.hint("rebalance").write.parquet(f"{self._folder.path}/{staging_dir}")
        return partial(self._folder.move, staging_dir, str(batch_id))

    def _read(self, indices: list[int]) -> DataFrame:
        if not indices:
            return create_empty_df(self._spark, self._columns)
        paths = (f"{self._folder.path}/{index}" for index in indices)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(*paths)


def _fenwick_indices(batch_id: int) -> Iterator[int]:
    """Yield the indices of the folders that cover batches 1 to ``batch_id`` without overlap."""
    while batch_id > 0:
        yield batch_id
        batch_id &= batch_id - 1

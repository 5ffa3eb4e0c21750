"""Row count checks that choose between a standard plan and one that splits hot keys.

One always-on device, one busy site or one long experiment can hold a large share of a table. The
checks here only affect the query plan; results are the same either way.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopscope.session import materialize, materialize_as_parquet

MAX_GROUP_ROWS = "spark.hopscope.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.hopscope.maxBroadcastRows"

_DEFAULT_LIMITS = {MAX_GROUP_ROWS: 100_000, MAX_BROADCAST_ROWS: 500_000}

# Once hot keys hold this share of the rows, a separate scan for the other keys isn't worth it.
_HOT_SHARE_THRESHOLD = 0.8

GroupTransform = Callable[[DataFrame, bool], DataFrame]


def _get_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def fits_one_task(df: DataFrame, row_count: int) -> bool:
    """Return whether a group of ``row_count`` rows is small enough for a single task."""
    return row_count <= _get_limit(df, MAX_GROUP_ROWS)


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table within the row limit, else a sort-merge join."""
    can_broadcast = row_count <= _get_limit(df, MAX_BROADCAST_ROWS)
    return df.hint("broadcast" if can_broadcast else "merge")


def prepare_lookup(summary: DataFrame, *, reused: bool = False) -> DataFrame:
    """Prepare a computed table, such as one row per device, for joins with much larger tables.

    The table is materialized and counted, and broadcast only if it is within the row limit.
    Otherwise the join shuffles and adaptive query execution splits skewed partitions, which it
    could not do if the summary's aggregation were still part of the join's stage. Set ``reused``
    to persist the table as Parquet when several actions or loop iterations read it.
    """
    summary = materialize_as_parquet(summary) if reused else materialize(summary)
    return with_join_hint(summary, summary.count())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Prepare ``summary`` with :func:`prepare_lookup` and null-safe join it to ``df``."""
    return join_lookup(df, prepare_lookup(summary), keys, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join an already prepared lookup table to ``df``, using null-safe equality on ``keys``."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class HotKeyDetector:
    """Counts rows per key to find the groups that are too large for one task."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot_keys: DataFrame | None = None
        self._treat_all_as_hot = False
        hot_key_expr = f"if(_rows > {_get_limit(df, MAX_GROUP_ROWS)}, struct({', '.join(keys)}), null)"
        row_counts = materialize(
            df.groupBy(*keys)
            .agg(expr("count(*) as _rows"))
            .groupBy(expr(f"{hot_key_expr} as hot_key"))
            .agg(expr("sum(_rows) as _rows"))
        )
        hot_key_count, hot_share = row_counts.selectExpr(
            "count(hot_key)",
            "sum(_rows) filter (where hot_key is not null) / sum(_rows)",
        ).first()
        if hot_key_count and hot_share >= _HOT_SHARE_THRESHOLD:
            self._treat_all_as_hot = True
        elif hot_key_count:
            self._hot_keys = with_join_hint(
                row_counts.dropna().select("hot_key.*"), hot_key_count
            )

    def route(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        """Apply ``transform(df, is_hot)`` to hot and cold keys separately and union the results."""
        if self._hot_keys is None:
            return transform(df, self._treat_all_as_hot)
        hot_df = join_lookup(df, self._hot_keys, self._keys, "semi")
        cold_df = join_lookup(df, self._hot_keys, self._keys, "anti")
        return transform(hot_df, True).unionByName(transform(cold_df, False))


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    is_hot: bool | None = None,
) -> DataFrame:
    """Apply ``transform(df, is_hot)``, reserving the more expensive plan for hot groups.

    Passing ``is_hot`` applies that value to all groups and skips hot key detection. Without keys
    the whole table is a single group, which is always treated as hot.
    """
    if not keys:
        return transform(df, True)
    if is_hot is None:
        return HotKeyDetector(df, keys).route(df, transform)
    return transform(df, is_hot)

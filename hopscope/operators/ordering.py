"""Row numbers and previous-value lookups over ordered groups of any size.

A window function processes each group in a single task. Groups too large for one task are
range-partitioned instead, and one summary row per group and partition propagates the result across
partition boundaries. Hot keys are detected from group sizes unless ``hot`` is set explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, spark_partition_id

from hopscope.operators.skew import join_summary, apply_with_skew_handling
from hopscope.session import materialize

Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    *,
    hot: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``. Ties get consecutive numbers."""

    def add_row_number(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        if is_hot:
            return _row_number_across_partitions(
                _range_partition(subset_df, keys, order_by), keys, output_col
            )
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return subset_df.withColumn(
            output_col, F.row_number().over(window).cast("bigint")
        )

    return apply_with_skew_handling(df, keys, add_row_number, hot)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
    *,
    hot: bool | None = None,
) -> DataFrame:
    """Add the last non-null value of ``value_col`` from the preceding rows in the same group."""

    def add_previous_value(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        if is_hot:
            return _previous_value_across_partitions(
                _range_partition(subset_df, keys, order_by), keys, value_col, output_col
            )
        return subset_df.withColumn(
            output_col,
            last(value_col, ignorenulls=True).over(
                _preceding_rows_window(keys, order_by)
            ),
        )

    return apply_with_skew_handling(df, keys, add_previous_value, hot)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a consecutive ``_position``.

    The input partition ID is the tiebreaker, so even large numbers of identical rows are spread
    out, and task retries are deterministic. Range bounds are sampled, so the result is
    materialized: all downstream computations must see the same partition boundaries.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .drop("_origin")
    )
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() as _slice",
            "monotonically_increasing_id() as _position",
        )
    )


def _row_number_across_partitions(
    partitioned_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    partition_keys = [*keys, "_slice"]
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_rows_window(keys, ["_slice"])), lit(0)
    )
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(expr("count(*) as _rows"), expr("min(_position) as _first"))
        .select(*partition_keys, (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    numbered_df = join_summary(partitioned_df, offsets, partition_keys).withColumn(
        output_col, expr("_position + _shift")
    )
    return numbered_df.drop("_slice", "_position", "_shift")


def _previous_value_across_partitions(
    partitioned_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    partition_keys = [*keys, "_slice"]
    last_non_null = last(value_col, ignorenulls=True)
    boundary_values = (
        partitioned_df.groupBy(*partition_keys)
        .agg(
            expr(
                f"max_by({value_col}, _position) filter (where {value_col} is not null) {value_col}"
            )
        )
        .select(
            *partition_keys,
            last_non_null.over(_preceding_rows_window(keys, ["_slice"])).alias(
                "_handed_over"
            ),
        )
        .filter("_handed_over is not null")
    )
    previous_value = coalesce(
        last_non_null.over(_preceding_rows_window(partition_keys, ["_position"])),
        "_handed_over",
    )
    result_df = join_summary(
        partitioned_df, boundary_values, partition_keys, "left"
    ).withColumn(output_col, previous_value)
    return result_df.drop("_slice", "_position", "_handed_over")

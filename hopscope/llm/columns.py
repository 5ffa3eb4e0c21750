"""Column expressions for words, and helpers that pack rows into structs to avoid name conflicts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from hopscope.operators.skew import join_lookup, with_join_hint
from hopscope.session import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "fingerprint")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(value: Column) -> Column:
    """Split ``value`` into an array of words."""
    return regexp_extract_all(value, lit(WORD), 0)


def row_key() -> list[Column]:
    """Return the column expressions for :data:`ROW_KEY`."""
    return [col("doc_id").cast("bigint"), xxhash64(text()).alias("fingerprint")]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def pack_row(df: DataFrame, *columns: Column, without: str | None = None) -> DataFrame:
    """Select ``columns`` and pack the input columns into a ``row`` struct to avoid name conflicts.

    The column named by ``without`` keeps its position in the struct but is set to null.
    """
    row_struct = struct(*(col(f"`{name.replace('`', '``')}`") for name in df.columns))
    if without:
        row_struct = row_struct.withField(without, lit(None).cast("boolean"))
    return df.select(row_struct.alias("row"), *columns)


def unpack_row(packed_df: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Reverse :func:`pack_row`, with ``added_columns`` overwriting columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(columns | {name: col(name) for name in added_columns}).values()
    )


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``flags_df``, deduplicated by id and text.

    ``flags_df`` has one row per row of ``docs``, with its :data:`ROW_KEY`. Only dropped or
    duplicated keys are joined, so the texts are not shuffled as long as there are few such keys.
    """
    exclusions = materialize(
        flags_df.groupBy(*ROW_KEY)
        .agg(expr("bool_or(kept) as kept"), expr("count(*) as copies"))
        .filter("not kept or copies > 1")
    )
    packed_df = pack_row(docs, *row_key())
    unique_df = join_lookup(
        packed_df, with_join_hint(exclusions, exclusions.count()), ROW_KEY, "anti"
    )
    result_df = unique_df.select("row")
    dup_keys = exclusions.filter("kept")
    if dup_count := dup_keys.count():
        dup_df = join_lookup(
            packed_df, with_join_hint(dup_keys, dup_count), ROW_KEY, "semi"
        )
        min_row = expr("min_by(row, cast(row as string)) as row")
        result_df = result_df.unionByName(
            dup_df.groupBy(*ROW_KEY).agg(min_row).select("row")
        )
    return unpack_row(result_df)

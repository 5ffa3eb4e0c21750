"""Generic column transformations."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, explode, expr, get, struct, to_json

from hopscope.functions.text import json_entries


def with_columns_once(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Add expensive columns, given as Column expressions or SQL, evaluating each once per row.

    Spark pushes filters through a projection by inlining the column's expression, which would run
    a parser several times per row. Wrapping the columns in a generator blocks this pushdown.
    """
    fields = (
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    with_struct = df.withColumn("_once", struct(*fields))
    return with_struct.selectExpr("*", "inline_outer(array(_once))").drop("_once")


def clean_columns(
    df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop exported ``Unnamed`` index columns and those in ``drop``, then apply ``rename``.

    Missing columns are ignored.
    """
    unnamed_columns = (name for name in df.columns if "Unnamed" in name)
    return df.drop(*unnamed_columns, *drop).withColumnsRenamed(dict(rename or {}))


def flatten_json(
    df: DataFrame,
    column: str,
    keys: Sequence[str] | None = None,
    *,
    prefixed: bool = True,
) -> DataFrame:
    """Flatten a JSON object or map column into one string column per key, plus ``key_count``.

    If ``keys`` is omitted, they are inferred from the data. Duplicate keys take their last value.
    Input that is not a single valid JSON object produces nulls in all added columns.

    Keys are case-sensitive, but Spark can't store columns whose names differ only in case. Names
    that collide with an existing column or an earlier key are suffixed ``_2``, ``_3`` and so on.
    """
    json_column = column if dict(df.dtypes)[column] == "string" else to_json(column)
    parsed = with_columns_once(df, {"_entries": json_entries(json_column)})
    if keys is None:
        names = parsed.select(explode("_entries.key").alias("key")).distinct()
        keys = sorted(row.key for row in names.collect())
    prefix = f"{column}_" if prefixed else ""
    # Reverse the arrays so array_position finds the last occurrence of a duplicate key.
    parsed = with_columns_once(
        parsed, {"_keys": "reverse(_entries.key)", "_values": "reverse(_entries.value)"}
    )
    values = (
        get("_values", array_position("_keys", key).cast("int") - 1) for key in keys
    )
    *names, count_name = _deduplicate_names(
        [*(prefix + key for key in keys), "key_count"], df.columns
    )
    return parsed.select(
        *(f"`{name.replace('`', '``')}`" for name in df.columns),
        *(value.alias(name) for name, value in zip(names, values)),
        expr("array_size(array_distinct(_keys))").alias(count_name),
    )


def _deduplicate_names(requested: Sequence[str], existing: Iterable[str]) -> list[str]:
    """Resolve case-insensitive name collisions by adding numeric suffixes.

    A suffixed name never collides with another name in ``requested``.
    """
    used, reserved = (
        {name.lower() for name in names} for names in (existing, requested)
    )
    names = []
    for name in requested:
        suffixed = (f"{name}_{suffix}" for suffix in count(2))
        candidates = chain(
            [name], (alias for alias in suffixed if alias.lower() not in reserved)
        )
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in used)
        )
        used.add(names[-1].lower())
    return names

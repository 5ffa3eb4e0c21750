"""Column expressions for log text, file paths, CSV records and JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    try_url_decode,
    when,
)

from hopscope.functions.numbers import as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OBJECTS_SCHEMA = "array<map<string,string>>"
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def extract(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 from the first match of ``pattern``, or null if missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def percent_decode(text: Column | str) -> Column:
    """Decode percent-encoded text, preserving plus signs. Returns null for malformed escapes."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def extract_partition_value(uri: Column | str, name: str) -> Column:
    """Extract the value of the last ``name=value`` directory in a file URI, or null if missing."""
    return percent_decode(extract(uri, f".*/{name}=([^/]*)/"))


def tokens(text: Column | str) -> Column:
    """Split text on spaces and tabs into an array of non-empty tokens."""
    return regexp_extract_all(text, lit(r"[^ \t]+"), 0)


def split_quoted_fields(record: Column | str) -> Column:
    """Split a CSV record on unquoted commas, preserving the quotes in each field."""
    return regexp_extract_all(
        concat(lit(","), record), lit(r',((?:[^,"]++|"[^"]*+"?)*+)')
    )


def label(columns: Sequence[str], delimiter: str = ", ") -> Column:
    """Concatenate the non-null values of ``columns``, separated by ``delimiter``."""
    return concat_ws(delimiter, *(col(name).cast("string") for name in columns))


def json_entries(text: Column | str) -> Column:
    """Parse a JSON object into top-level ``(key, value)`` string pairs; null for any other input.

    Spark's parser stops after the first value, so it accepts trailing garbage. Wrapping the text
    in a two-element array that ends with a sentinel forces it to consume the entire input.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',{"end":"'), sentinel, lit('"}]'))
    trailer = get(from_json(wrapped, _JSON_OBJECTS_SCHEMA, _STRICT_JSON), 1)
    # The parser also accepts some non-ASCII characters as hex digits in Unicode escapes.
    has_invalid_escape = replace(text, lit("\\\\")).rlike(r"\\u(?![0-9A-Fa-f]{4})")
    is_valid = (try_element_at(trailer, lit("end")) == sentinel) & ~has_invalid_escape

    # Quote and tag numbers to preserve their exact text; the parser would convert them to doubles.
    quoted = regexp_replace(
        wrapped, lit(_NEXT_NUMBER), concat(lit('$1"'), sentinel, lit('$2"'))
    )
    tagged_number_pattern = concat(lit('"?'), sentinel, lit('([^"]*)"?'))
    entries = transform(
        map_entries(get(from_json(quoted, _JSON_OBJECTS_SCHEMA, _STRICT_JSON), 0)),
        lambda entry: entry.withField(
            "value", regexp_replace(entry["value"], tagged_number_pattern, lit("$1"))
        ),
    )
    return when(is_valid, entries)

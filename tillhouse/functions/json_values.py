"""Strict parsing of JSON from external sources.

Each body is parsed once into a ``VARIANT``, which preserves each value's JSON type and precision.
Fields are then extracted individually, so a malformed field becomes null without affecting others.

The extractors take a dotted path that starts with a ``VARIANT`` column, such as ``doc.common.mid``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.schemas import DATE, LONG, MONEY, STRING, TIMESTAMP

_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?([eE][+-]?[0-9]{{1,3}})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"

# A variant stores a number as a double if it has an exponent or more than 38 digits.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*-?(?:[0-9.]++[eE]|[0-9.]{39})"
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)"""


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Catalyst inlines a projected expression into every predicate that it pushes down. It does
    not push predicates through a generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def with_parsed_body(df: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed ``body`` if it is exactly one valid JSON object, otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the body is
    wrapped in an array with a sentinel, and accepted only if that sentinel is the second element.
    The sentinel is the body's own hash, so a body cannot forge it.

    For duplicate keys, the last value is kept. Spark exposes this only as a session config and
    reads it each time it plans the query, so the config is left enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    frame_sql = """try_parse_json(concat('[', body, ',"', seal, '"]'))"""
    doc_sql = """
        CASE WHEN try_variant_get(frame, '$[1]', 'string') = seal
            AND try_variant_get(frame, '$[0]', 'struct<>') IS NOT NULL
        THEN try_variant_get(frame, '$[0]', 'variant') END"""
    framed_df = evaluate_once(
        df.withColumn("seal", _body_sentinel()), frame=F.expr(frame_sql)
    )
    return evaluate_once(framed_df, doc=F.expr(doc_sql)).drop("seal", "frame")


def to_lossless_json(
    value_col: str, extract_value: Callable[[Column], Column]
) -> Column:
    """Serialize ``value_col``, taken from a valid ``body``, to JSON without losing numeric precision.

    In the rare case that a variant would round a number, the body is reparsed with its numbers
    encoded as strings. ``extract_value`` then selects the same value from that document.
    """
    body = F.col("body")
    prefix = F.concat(F.lit('"'), _body_sentinel())
    encoded_body = F.regexp_replace(
        body, F.lit(_NEXT_NUMBER_PATTERN), F.concat(F.lit("$1"), prefix, F.lit('$2"'))
    )
    encoded_json = F.to_json(extract_value(F.try_parse_json(encoded_body)))
    lossless_json = F.regexp_replace(
        encoded_json, F.concat(prefix, F.lit('([^"]*)"')), F.lit("$1")
    )
    return F.when(body.rlike(_INEXACT_NUMBER_PATTERN), lossless_json).otherwise(
        F.to_json(value_col)
    )


def may_contain_any(*terms: str) -> Column:
    """Build a cheap prefilter that is false only if no key or string in ``body`` equals one of ``terms``.

    This avoids parsing most irrelevant bodies. Bodies with a Unicode escape always pass, since the
    escape could encode part of a term.
    """
    body = F.col("body")
    condition = body.contains("\\u")
    for term in terms:
        condition = body.contains(f'{term}"') | condition
    return condition


def get_json_value(path: str) -> Column:
    """Return the JSON value at ``path``, or SQL null if it is missing."""
    return F.expr(_variant_get_sql(path, "variant"))


def is_object(path: str) -> Column:
    """Check whether the value at ``path`` is an object, including an empty one."""
    return F.expr(f"{_variant_get_sql(path, 'struct<>')} IS NOT NULL")


def get_object_fields(path: str) -> Column:
    """Return an object's fields as a map from key to JSON value, or null for non-objects."""
    return F.expr(_variant_get_sql(path, "map<string,variant>"))


def has_fields(path: str) -> Column:
    """Check whether the value at ``path`` is a non-empty object."""
    return F.coalesce(F.size(get_object_fields(path)) > 0, F.lit(False))


def get_array_elements(path: str) -> Column:
    """Return an array's elements as JSON values, or null for non-arrays."""
    return F.expr(_variant_get_sql(path, "array<variant>"))


def text_at(path: str) -> Column:
    """Extract a JSON string or number as a string."""
    return F.expr(_scalar_sql(path, "STRING|BIGINT|DECIMAL|DOUBLE"))


def integer_at(path: str) -> Column:
    """Extract a quoted or unquoted 64-bit integer."""
    return F.expr(
        f"try_cast({_full_match_sql(_scalar_sql(path, 'STRING|BIGINT'), _INTEGER_PATTERN)} AS bigint)"
    )


def money_at(path: str) -> Column:
    """Extract a quoted or unquoted number, rounded half up to cents."""
    number_sql = _full_match_sql(_variant_get_sql(path, "string"), _NUMBER_PATTERN)
    return F.expr(f"try_cast({number_sql} AS {MONEY.simpleString()})")


def date_at(path: str) -> Column:
    """Extract a ``yyyy-MM-dd`` date, or null if it is invalid."""
    return F.expr(
        f"try_cast({_full_match_sql(_variant_get_sql(path, 'string'), _DATE_PATTERN)} AS date)"
    )


def time_at(path: str) -> Column:
    """Extract a ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, or null if it is invalid."""
    return F.expr(
        f"try_cast({_full_match_sql(_variant_get_sql(path, 'string'), _TIMESTAMP_PATTERN)} || 'Z' AS timestamp_ltz)"
    )


_READERS = {
    STRING: text_at,
    LONG: integer_at,
    MONEY: money_at,
    DATE: date_at,
    TIMESTAMP: time_at,
}


def get_typed_field(path: str, field: StructField) -> Column:
    """Extract ``field`` from the object at ``path``, using its schema type and name."""
    return _READERS[field.dataType](f"{path}.{field.name}").alias(field.name)


def _body_sentinel() -> Column:
    return F.sha1("body")


def _variant_get_sql(path: str, data_type: str) -> str:
    column, dot, subpath = path.partition(".")
    return f"try_variant_get({column}, '${dot}{subpath}', '{data_type}')"


def _scalar_sql(path: str, type_pattern: str) -> str:
    type_sql = f"schema_of_variant({_variant_get_sql(path, 'variant')})"
    return f"CASE WHEN {type_sql} RLIKE '^(?:{type_pattern})' THEN {_variant_get_sql(path, 'string')} END"


def _full_match_sql(value_sql: str, pattern: str) -> str:
    return rf"regexp_extract({value_sql}, r'\A{pattern}\z', 0)"

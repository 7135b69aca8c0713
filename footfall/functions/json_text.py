"""Strict parsing of untrusted JSON objects."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    to_json,
    when,
)

from footfall.functions.frames import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

# Randomized so that clients cannot forge the sentinel key.
_SENTINEL = f"seal{secrets.token_hex(6)}"


def with_json_object(df: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Parse ``text`` into struct column ``name`` with ``fields`` (DDL); null unless it is exactly one valid JSON object.

    ``from_json`` alone stops at the first closing brace, so it accepts trailing garbage, and it can return partial
    results for malformed input. To detect both, the text is parsed as the first element of an array, followed by a
    sentinel. The sentinel is parsed as the second element only if the text before it is one complete value.

    Duplicate keys are allowed at any nesting depth. Spark only exposes this as a session config, which it reads at
    execution time, so this function enables the config as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{_SENTINEL}: boolean, {fields}>>, failure string",
        _STRICT_JSON_OPTIONS,
    )
    elements = col(name)[_SENTINEL]
    is_valid = (
        col(name)["failure"].isNull()
        & (size(elements) == 2)
        & get(elements, 1)[_SENTINEL]
    )
    body = when(is_valid, get(elements, 0))
    return df.withColumn(name, evaluate_once(parsed)).withColumn(
        name, evaluate_once(body)
    )


def variant_to_strict_long(value: Column) -> Column:
    """Convert a variant to a long if it is a 64-bit integer literal (not ``"7"`` or ``7.0``); otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", to_json(value).cast("long"))


def written_string(value: Column) -> Column:
    """Convert a variant to a string if it is a JSON string; otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def spelling(value: Column) -> Column:
    """Serialize a variant to normalized JSON (``7.0`` becomes ``7``); null if the value is null or missing."""
    return when(~is_variant_null(value), to_json(value))


def coerce_to_long(json_text: Column) -> Column:
    """Coerce JSON text from :func:`spelling` to a long; null unless it is a whole number, digit string or boolean."""
    # A double loses the fractional part of a large number, so check the text for a fraction before casting.
    number = when(~json_text.rlike(r"\.0*[1-9][0-9]*$"), json_text).try_cast("double")
    fallback = (
        when(
            json_text.rlike(r'^"?-?[0-9]+"?$'),
            btrim(json_text, lit('"')).try_cast("long"),
        )
        .when(json_text.isin("true", "false"), (json_text == "true").cast("long"))
        .when((number % 1 == 0) & (F.abs(number) < 2.0**63), number.cast("long"))
    )
    return coalesce(json_text.try_cast("long"), fallback)

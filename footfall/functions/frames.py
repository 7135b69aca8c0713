"""Small helpers for shaping query plans."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer cannot inline it into each expression that uses it."""
    return explode(array(value))


def make_struct(**fields: Column | int | float | str | bool) -> Column:
    """Build a struct from columns and literals. ``F.inline`` expands an array of these into rows."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a numeric array as a single constant. Thousands of separate literals would slow down query planning."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side values. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(schema)))
    )

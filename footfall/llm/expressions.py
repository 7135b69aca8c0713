"""Native Spark array expressions for operators that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute an integer array's prefix sums in O(log n) passes. Appending one at a time would take quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return let(
        values,
        lambda array: aggregate(
            index_range(F.length(F.bin(size(array)))), array, add_shifted
        ),
    )


def spans_from_ends(ends: Column) -> Column:
    """Convert ascending exclusive end offsets to consecutive (``start``, ``length``) spans, starting at 0."""

    def build_span(offsets: Column, end: Column, index: Column) -> Column:
        start = coalesce(get(offsets, index - 1), lit(0))
        return struct(start.alias("start"), (end - start).alias("length"))

    return let(
        ends,
        lambda offsets: transform(
            offsets, lambda end, index: build_span(offsets, end, index)
        ),
    )


def slice_array(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` elements from 0-based ``start``. Spark's ``slice`` would copy the whole array on each call."""
    return transform(index_range(length), lambda offset: values[start + offset])


def join_span(parts: Column, span: Column, separator: str) -> Column:
    """Concatenate the strings of ``parts`` within a span from :func:`spans_from_ends`, using ``separator``."""
    return concat_ws(separator, slice_array(parts, span["start"], span["length"]))

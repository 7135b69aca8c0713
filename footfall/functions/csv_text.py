"""Parse individual CSV lines whose field count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Quoted field content, with quotes escaped by doubling. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. An unclosed quote extends to the end of the line."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'), 1
    )
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    content, suffix = [
        regexp_extract(field, f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    ]
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def parse_strict_long(text: Column) -> Column:
    """Parse optionally signed digits as a long; null for anything else, including padding, fractions and overflow."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))

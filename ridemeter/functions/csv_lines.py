"""Column expressions for parsing CSV lines with an unknown number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches a field and its trailing comma: either quoted (inner quotes doubled) or up to the next comma.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes use a cheaper split."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null for an empty field."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)

"""Expressions for inspecting raw CSV lines without applying a schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, regardless of field length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones. Commas in quoted fields are ignored."""
    without_quoted = F.regexp_replace(line, rf"(?<![^,]){_QUOTED_FIELD}(?![^,])", "")
    stripped_line = F.when(line.contains('"'), without_quoted).otherwise(line)
    return F.size(F.split(stripped_line, ","))


def header_names(line: Column) -> Column:
    """Parse a header line into an array of unquoted, trimmed column names."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*),")
    )
    return F.transform(
        fields, lambda field: F.trim(F.regexp_replace(field, r'^"(.*)"$', "$1"))
    )

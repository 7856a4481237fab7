"""Validate and split CSV records that are read as one string per line.

``from_csv`` is unsuitable here because it silently accepts stray quotes and alters some control characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^,"]*+'


def is_well_formed(line: Column, field_count: int) -> Column:
    """Check whether the line has exactly ``field_count`` valid fields.

    A valid field either contains no comma or double quote, or is double-quoted with inner quotes doubled.
    """
    field_pattern = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{field_count - 1}}}+\z")


def count_fields(line: Column) -> Column:
    """Return the number of fields in the line, or null if it is malformed. An empty line has one field."""
    field_pattern = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
    separators = F.regexp_replace(line, r'"[^"]*+"|[^,"]++', "")
    return F.when(
        line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z"),
        F.length(separators) + 1,
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line's last field has an unclosed quote, as in a multiline record."""
    closed_field_pattern = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_field_pattern})*+"{_QUOTED_TEXT}\z'
    )


def split_fields(line: Column, field_count: int | None = None) -> Column:
    """Split a line into an array of fields for :func:`get_field`, or return null if it is malformed."""
    is_valid = (
        count_fields(line).isNotNull()
        if field_count is None
        else is_well_formed(line, field_count)
    )
    field_pattern = f',"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+'
    fields = F.when(
        line.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field_pattern), 1),
    )
    return F.when(is_valid, fields.otherwise(F.split(line, ",")))


def get_field(fields_column: str, index: int) -> Column:
    """Return the unescaped field at a zero-based index of a :func:`split_fields` column, or null if it is empty."""
    return F.expr(f"""nullif(replace(get({fields_column}, {index}), '""', '"'), '')""")

"""Strict parsing of a single CSV line.

Spark's CSV reader supports only one null marker, silently closes unterminated quotes and accepts numbers such as `1e3`
or `+4`. These expressions expose the raw fields so the loader can report precise errors to data producers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.sql_text import quoted

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_WHOLE_NUMBER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, or return null if it has an unterminated quote.

    A quote is only special at the start of a field. Until it closes, commas are literal and `""` is an escaped quote.
    """
    # An unterminated quote consumes the rest of the line, including the appended comma; no valid field ends in a comma.
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}(?=,)|(?s:.++)),?"), 1
    )
    return F.get(
        F.filter(
            F.array(fields), lambda matches: ~F.element_at(matches, -1).endswith(",")
        ),
        0,
    )


def parse_fields(line: Column) -> Column:
    """Split a line with `split_fields`, then unquote each field and convert null markers to null."""
    return F.transform(F.transform(split_fields(line), _unquote), _missing_to_null)


def is_decimal(column: str) -> Column:
    """Check that the value is ASCII digits with an optional minus sign and an optional fractional part."""
    return F.col(column).rlike(_DECIMAL)


def as_number(column: str, data_type: str) -> Column:
    """Cast a string column to 'bigint' or 'double'.

    Return null unless the value is in plain decimal notation and its integer part fits in 64 bits.
    """
    text = quoted(column)
    if data_type == "bigint":
        return F.expr(
            f"if({text} RLIKE r'{_WHOLE_NUMBER}', try_cast({text} AS bigint), NULL)"
        )
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS bigint)"
    return F.expr(
        f"if({text} RLIKE r'{_DECIMAL}' AND {integer_part} IS NOT NULL, try_cast({text} AS double), NULL)"
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})"', 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_TEXT}"', "")
    rest = F.substr(field, F.lit(2))
    content = F.substring_index(rest, '"', 1)
    is_simple_quoted = rest == F.concat(content, F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(is_simple_quoted, content)
        .otherwise(F.concat(unescaped, suffix))
    )


def _missing_to_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)

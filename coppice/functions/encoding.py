"""Encode raw columns, given by name, as model features. Every flag is 0 or 1, and 0 when its input is null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.sql_text import literal, quoted


def binary_encode(column: str, value: str) -> Column:
    """Return 1 if the column equals `value` exactly, without trimming or case folding."""
    return _flag(f"{quoted(column)} = {literal(value)}")


def one_hot(column: str, values: Iterable[str]) -> dict[str, Column]:
    """One-hot encode a fixed vocabulary into `<column>_<value>` flags. Unknown values encode as all zeros."""
    return {
        f"{column}_{value.lower()}": binary_encode(column, value) for value in values
    }


def range_flags(
    column: str, bins: Mapping[str, tuple[float | None, float | None]]
) -> dict[str, Column]:
    """Return one flag per named bin `low <= value < high`, where None means unbounded. NaN matches no bin."""

    def range_predicate(low: float | None, high: float | None) -> str:
        bounds = {">=": low, "<": high}
        return " AND ".join(
            f"{_known(column)} {op} {literal(val)}"
            for op, val in bounds.items()
            if val is not None
        )

    return {name: _flag(range_predicate(*edges)) for name, edges in bins.items()}


def presence_flag(column: str) -> Column:
    """Return 1 for any non-null value, including an empty string."""
    return _flag(f"{quoted(column)} IS NOT NULL")


def group_size(companion_columns: Iterable[str]) -> Column:
    """Return the sum of the companion counts plus one for the passenger, or null if any count is null."""
    return F.expr(f"{_total(companion_columns)} + 1")


def zero_sum_flag(columns: Iterable[str]) -> Column:
    """Return 1 if the columns are all non-null and sum to zero."""
    return _flag(f"{_total(columns)} = 0")


def fill_missing(column: str, fill_value: float | None) -> Column:
    """Replace null and NaN with `fill_value`."""
    return F.expr(f"coalesce({_known(column)}, {literal(fill_value)})")


def log_feature(column: str, fill_value: float | None) -> Column:
    """Return ln(1 + value) after imputing missing values, or null where the logarithm is undefined."""
    return F.log1p(fill_missing(column, fill_value))


def first_match(column: str, rules: Mapping[str, str], default: str) -> Column:
    """Return the value of the first rule whose key is a substring of the column, or `default` if none matches."""
    cases = (
        f"WHEN contains({quoted(column)}, {literal(text)}) THEN {literal(rules[text])}"
        for text in rules
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {literal(default)} END")


def _flag(condition: str) -> Column:
    return F.expr(f"if({condition}, 1, 0)")


def _known(column: str) -> str:
    return f"nanvl({quoted(column)}, NULL)"


def _total(columns: Iterable[str]) -> str:
    return " + ".join(f"bigint({quoted(column)})" for column in columns)

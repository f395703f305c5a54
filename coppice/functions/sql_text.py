"""Format identifiers and literals as Spark SQL.

Each Python operator on a Column makes several JVM calls, which adds up to seconds for wide tables. Long or
frequently repeated expressions are therefore built as SQL strings and passed to Spark in one call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(value: str | int | float | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword argument name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]

"""Extract numeric fields from request payloads using strict JSON parsing."""

from __future__ import annotations

import json
import re
from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_seal"
# Spark's parser limits numbers to 1,000 digits and nesting to 1,000 levels. Shorter payloads cannot hit either limit.
_SAFE_PAYLOAD_CHARS = 1000
_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"""|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"""
    r"""|(?P<word>true|false|null)|(?P<mark>[^ \t\n\r]))"""
)


def parse_with_sentinel(payload: Column, names: Sequence[str]) -> Column:
    """Parse the payload in a JSON array, followed by a sentinel object; pass the result to `extract_members`.

    `from_json` ignores anything after the first value. Inside an array, trailing text either causes a syntax error
    or displaces the sentinel. The sentinel contains the payload's hash, so the payload cannot spoof it.
    """
    text = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_SENTINEL}":'),
        F.xxhash64(payload).cast("string"),
        F.lit("}]"),
    )
    fields_ddl = ", ".join(f"`{name}` double" for name in names)
    return F.from_json(
        text, f"array<struct<{fields_ddl}, {_SENTINEL} bigint>>", _STRICT_JSON_OPTIONS
    )


def extract_members(parsed: Column, payload: Column) -> Column:
    """Return a struct of the requested members, or null if the payload is not a single JSON object.

    Non-numeric members are null. JSON leaves duplicate keys undefined; the last numeric or null value is used here.
    """
    return F.when(
        F.get(parsed, 1)[_SENTINEL] == F.xxhash64(payload),
        F.get(parsed, 0).dropFields(_SENTINEL),
    )


def reparse_oversized(members: Column, payload: Column, names: Sequence[str]) -> Column:
    """Reparse long payloads rejected by `extract_members`, without size limits. Only those are sent to the UDF."""
    struct_type = pa.struct([(name, pa.float64()) for name in names])

    @F.arrow_udf(f"struct<{', '.join(f'`{name}` double' for name in names)}>")
    def parse_oversized(texts: pa.Array) -> pa.Array:
        parsed = pa.array(
            [_top_level_numbers(text, names) for text in texts.drop_null().to_pylist()],
            struct_type,
        )
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return parsed.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

    needs_reparse = members.isNull() & (F.length(payload) > _SAFE_PAYLOAD_CHARS)
    return F.coalesce(
        members, parse_oversized(F.when(needs_reparse, F.make_valid_utf8(payload)))
    )


def _top_level_numbers(
    text: str, names: Container[str]
) -> dict[str, float | None] | None:
    """Parse the requested top-level numbers into a dict, with the same semantics as `extract_members`.

    Unlike `json.loads`, this uses an explicit stack, so it supports any nesting depth.
    """
    members = {}
    bracket_stack = []
    name = None
    expected = "object"
    can_close = False
    for match in _TOKEN.finditer(text.rstrip(" \t\n\r")):
        token_type = match.lastgroup
        token = match[match.lastgroup]
        if can_close and bracket_stack and token == bracket_stack[-1]:
            bracket_stack.pop()
            expected = ","
        elif (
            token == "{"
            and expected in ("object", "value")
            or token == "["
            and expected == "value"
        ):
            bracket_stack.append("}" if token == "{" else "]")
            expected = "name" if token == "{" else "value"
            can_close = True
        elif token_type == "text" and expected == "name":
            name = json.loads(token)
            expected = ":"
            can_close = False
        elif token_type != "mark" and expected == "value":
            if (
                len(bracket_stack) == 1
                and name in names
                and (token_type == "number" or token == "null")
            ):
                members[name] = float(token) if token_type == "number" else None
            expected, can_close = ",", True
        elif token == expected and bracket_stack:
            expected = "name" if token == "," and bracket_stack[-1] == "}" else "value"
            can_close = False
        else:
            return None
    return members if expected == "," and not bracket_stack else None

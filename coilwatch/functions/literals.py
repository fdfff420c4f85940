"""Format Python values and names as Spark SQL literals and identifiers."""

import math
from collections.abc import Iterable, Mapping

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def double(value: float | None) -> str:
    """Return a full-precision DOUBLE literal. Without the `D` suffix, Spark would parse it as DECIMAL."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    return f"'{value.translate(_ESCAPES)}'"


def string_array(values: Iterable[str]) -> str:
    return f"CAST({array(map(string, values))} AS ARRAY<STRING>)"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, object]) -> str:
    """Build a struct from named expressions. Nested mappings become nested structs."""
    pairs = (
        f"{string(name)}, {struct(sql) if isinstance(sql, Mapping) else sql}"
        for name, sql in fields.items()
    )
    return f"named_struct({', '.join(pairs)})"


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def bind(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`. The value is evaluated once, even if `body` uses it inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"

"""Quote identifiers and literals for use in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date

type Scalar = str | int | float | date | None

# Escape the brace because Spark applies variable substitution to "${name}", even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def ident(name: str) -> str:
    """Quote a column name so that it can contain spaces, dots and other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats retain full precision."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case float():
            return f"double('{float(value)!r}')"
        case date():
            return f"DATE'{value.isoformat()}'"
        case _:
            return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))

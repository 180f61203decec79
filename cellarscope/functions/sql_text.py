"""Helpers for building SQL strings.

Long expressions are assembled as strings and parsed once. Building them from ``Column`` operators
would cost a JVM round trip for every term.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format a finite number as a SQL double literal with full precision."""
    return f"{float(value)!r}D"

"""Helpers for safely quoting SQL identifiers and string literals."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def format_literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))

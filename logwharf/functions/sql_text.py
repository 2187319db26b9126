"""Spark SQL string builders for expressions generated from a schema.

Each ``Column`` operation is a call into the JVM, whereas a SQL string is parsed in a single call. This matters
when a decoder is replanned for every micro-batch.
"""

from collections.abc import Iterable


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[int | str]) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(
        quote_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return f"{expression} IN ({literals})" if literals else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def named_struct(fields: Iterable[tuple[str, str]]) -> str:
    """Build a struct expression from ``(name, expression)`` pairs."""
    return f"named_struct({', '.join(f'{quote_literal(name)}, {expression}' for name, expression in fields)})"

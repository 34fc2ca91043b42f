"""Helpers for safely quoting identifiers and literals in SQL expression strings."""

import json
from collections.abc import Iterable, Mapping, Sequence

# "$" is escaped because Spark substitutes ${...} in SQL text, even inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return f"({value})"


def constant_at(
    numbers: Sequence[float], index: str, element_type: str = "bigint"
) -> str:
    """Look up ``numbers[index]`` in a constant array.

    The array is encoded as JSON so that the SQL parser sees thousands of numbers as one token.
    """
    return f"get(from_json('{json.dumps(list(numbers))}', 'array<{element_type}>'), {index})"


def options(settings: Mapping[str, str]) -> str:
    """Build the options map for ``from_json`` and ``to_json``."""
    return (
        f"map({', '.join(literal(part) for pair in settings.items() for part in pair)})"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in mapping order."""
    items = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(CAST(array({', '.join(items)}) AS array<string>))"


def named(expressions: Mapping[str, str]) -> list[str]:
    """Alias each entry as ``expression AS name`` for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive select expression once per row, even if downstream filters use it.

    Catalyst inlines an ordinary expression into each filter that it pushes down. It cannot push a
    filter below the generator whose output the filter reads.
    """
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within the expression ``body``.

    Catalyst would otherwise inline a column's expression into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"

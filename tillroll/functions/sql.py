"""Helpers for quoting and composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

NULL_STRING = "CAST(NULL AS STRING)"


def literal(value: str | int | float | None) -> str:
    """Format a Python value as an escaped SQL literal. Always use this to embed settings and patterns in SQL."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column, field or table name."""
    if "${" in name:
        raise ValueError(
            f"the name {name!r} cannot be used, because Spark would replace ${{...}} by a setting"
        )
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for the regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether the value equals one of the given strings."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def struct(fields: Mapping[str, str] | None = None, /, **named_fields: str) -> str:
    """Build a named struct from the given expressions, preserving field order."""
    pairs = (
        f"{literal(name)}, {value}"
        for name, value in {**(fields or {}), **named_fields}.items()
    )
    return f"named_struct({', '.join(pairs)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array with the labels of all true conditions."""
    labels = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(labels)}))"


def matching_positions(array: str, name: str, condition: str) -> str:
    """Return the 1-based positions of the elements that satisfy ``condition``, with ``name`` bound to each element."""
    return f"array_compact(transform({array}, ({name}, index) -> IF({condition}, index + 1, NULL)))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_json(value: str, *, keep_nulls: bool) -> str:
    """Serialize a value to compact JSON. ``keep_nulls`` overrides the session's default for null fields."""
    return f"to_json({value}, map('ignoreNullFields', '{str(not keep_nulls).lower()}'))"

"""Names for result columns beside whatever columns the input has."""

from __future__ import annotations


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores behind it until no column has it; letter case does not count."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name

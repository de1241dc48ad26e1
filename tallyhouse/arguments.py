"""Job argument validation that fails fast, before any data is read."""

from collections.abc import Sequence
from typing import TypeVar

T = TypeVar("T")


def require_distinct_values(name: str, values: Sequence[T]) -> list[T]:
    """Validate that `values` is a non-empty list without nulls and return it deduplicated."""
    if not values or isinstance(values, str) or any(value is None for value in values):
        raise ValueError(
            f"{name} must be a non-empty list without nulls, not {values!r}"
        )
    return list(dict.fromkeys(values))


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` if `value` is None or less than 1."""
    if value is None or value < 1:
        raise ValueError(f"{name} must be positive, not {value!r}")

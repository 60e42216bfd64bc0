"""Scans of the flight store with caller-defined filters and projections."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwing.functions.fields import (
    FIELD_POSITIONS,
    field_number,
    field_text,
    parse_column,
)

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
# Columns stored alongside a row's packed fields. These can be filtered without unpacking.
CELL_COLUMNS = ("row_key", "year_cell")


@dataclass(frozen=True)
class Condition:
    """A comparison of ``row_key``, ``year_cell`` or a flight field with a constant.

    Strings are compared as is, in byte order. For a numeric constant, the field is parsed as a
    number and truncated toward zero; non-numeric values fail every comparison, including ``!=``.
    """

    field: str
    comparison: str
    value: str | int | float

    def __post_init__(self):
        _validate_field_name(self.field)
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; use {' '.join(COMPARISONS)}"
            )

    def holds(self) -> Column:
        """Return a predicate that evaluates this condition on an unpacked row."""
        if isinstance(self.value, str):
            column = _text_column(self.field)
        else:
            column = (
                parse_column(self.field, "int")
                if self.field in CELL_COLUMNS
                else field_number(self.field)
            )
        return COMPARISONS[self.comparison](column, self.value)


@dataclass(frozen=True)
class Scan:
    """A query that selects ``fields`` as strings from the rows matching all ``conditions``."""

    conditions: Sequence[Condition]
    fields: Sequence[str]

    def __post_init__(self):
        for name in self.fields:
            _validate_field_name(name)

    def texts(self) -> Column:
        """Return the selected fields of an unpacked row as an array of strings."""
        return F.array(*map(_text_column, self.fields)).cast("array<string>")


def build_row_filter(conditions: Sequence[Condition]) -> Column:
    """Build a predicate matching the unpacked rows that satisfy all conditions."""
    return reduce(
        operator.and_, (condition.holds() for condition in conditions), F.lit(True)
    )


def build_pushdown_filter(conditions: Sequence[Condition]) -> Column:
    """Build the part of ``build_row_filter`` that needs no unpacking and can be pushed down."""
    return build_row_filter(
        [condition for condition in conditions if condition.field in CELL_COLUMNS]
    )


def _text_column(name: str) -> Column:
    return F.col(name) if name in CELL_COLUMNS else field_text(name)


def _validate_field_name(name: str) -> None:
    if name not in CELL_COLUMNS and name not in FIELD_POSITIONS:
        raise ValueError(
            f"unknown field {name!r}; use row_key, year_cell or a flight field"
        )

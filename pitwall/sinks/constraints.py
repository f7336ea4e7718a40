"""Store constraints. Records are validated before writing so that one invalid record cannot fail a whole write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from pitwall.schemas import DRIVER_DETAILS, LAP_KEY, LAP_TABLE, MESSAGE_TABLE


@dataclass(frozen=True)
class Constraint:
    """A NOT NULL constraint on a column or, if ``max_length`` is set, a limit on its length in characters."""

    column: str
    max_length: int | None = None

    @property
    def rule(self) -> str:
        """The rule name reported for a violation."""
        return "not_null" if self.max_length is None else "too_long"

    def is_breached(self) -> Column:
        """Return a predicate for rows that violate this constraint. Nulls never violate a length limit."""
        if self.max_length is None:
            return expr(f"{self.column} IS NULL")
        return expr(f"length({self.column}) > {self.max_length}")


# Required key columns and string length limits of the store tables, by topic.
CONSTRAINTS = {
    "laps": [Constraint(column) for column in LAP_KEY],
    "drivers": [Constraint(column, max_length=255) for column in DRIVER_DETAILS],
    "race_control": [
        Constraint("session_key"),
        Constraint("category", 50),
        Constraint("flag", 50),
    ],
}
TABLE_CONSTRAINTS = {
    LAP_TABLE: CONSTRAINTS["laps"] + CONSTRAINTS["drivers"],
    MESSAGE_TABLE: CONSTRAINTS["race_control"],
}


def rejection_reason(constraints: Sequence[Constraint]) -> Column:
    """Why a row is refused, such as ``flag: too_long``; null if it is accepted."""
    return coalesce(
        *(
            when(check.is_breached(), f"{check.column}: {check.rule}")
            for check in constraints
        )
    )

"""Conditions in the caller's own code, for what SQL cannot say."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rowproof.functions.names import column
from rowproof.plans.errors import RuleError

# A column that is true for good rows, or a function, such as a UDF, that makes one from a rule's target columns.
Predicate = Column | Callable[..., Column]


@dataclass(frozen=True)
class Code:
    """A predicate with the name that stands for it in a rule file.

    A file never holds or imports code. Its reader supplies the predicates, and a name without one is a fault.
    """

    name: str
    # Comparing columns would build an expression, so two of these are equal by their names and ``identity``.
    predicate: Predicate | None = field(compare=False)
    identity: int = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "identity", id(self.predicate))

    def on(self, targets: Sequence[str]) -> Column:
        if self.predicate is None:
            raise RuleError(f"No code named {self.name!r} was supplied.")
        try:
            built = (
                self.predicate
                if isinstance(self.predicate, Column)
                else self.predicate(*map(column, targets))
            )
        except (TypeError, ValueError) as error:
            raise RuleError(
                f"{self.name} cannot be applied to the targets: {error}"
            ) from error
        if not isinstance(built, Column):
            raise RuleError(f"{self.name} gives {type(built).__name__}, not a column.")
        return built


def _as_series(values: pa.Array) -> pd.Series:
    series = values.to_pandas()
    return (
        series.dt.tz_localize(None)
        if isinstance(series.dtype, pd.DatetimeTZDtype)
        else series
    )


def vectorised(test: Callable[..., pd.Series]) -> Callable[..., Column]:
    """Turn a function from pandas Series, one per target, to a boolean Series into a predicate.

    As everywhere, null passes: the function sees only the rows in which no target is null or NaN. The others go before
    pandas gets the batch, as it would round 64-bit integers to doubles beside a null. A struct arrives as a dict, and
    a timestamp as the session's local time.
    """

    def over_batch(*targets: pa.Array) -> pa.Array:
        filled = ~np.any(
            [
                values.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
                for values in targets
            ],
            0,
        )
        verdicts = pd.Series(pd.NA, range(len(filled)), "boolean")
        if filled.any():
            found = pd.array(
                test(*(_as_series(values.filter(filled)) for values in targets)),
                "boolean",
            )
            if len(found) != filled.sum():
                raise ValueError(
                    f"{test.__name__} gave {len(found)} verdicts for {filled.sum()} rows."
                )
            verdicts[filled] = found
        return pa.array(verdicts, pa.bool_())

    def predicate(*targets: Column) -> Column:
        return arrow_udf(over_batch, "boolean")(*targets)

    over_batch.__name__ = predicate.__name__ = test.__name__
    return predicate

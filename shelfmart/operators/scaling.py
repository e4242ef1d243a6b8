"""Standardise numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.sql_text import literal, quoted
from shelfmart.sources import files


class Moments(NamedTuple):
    """A column's mean and population standard deviation; both None if it had no values."""

    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class Scaler:
    """Centres columns and divides by their population standard deviation, or by 1 if that is 0."""

    moments: Mapping[str, Moments]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> Scaler:
        """Compute each column's mean and standard deviation in one pass, ignoring nulls.

        ``weight`` names an optional column of frequency weights.
        """
        stats = df.selectExpr(
            *(_moments(quoted(name), weight) for name in columns)
        ).first()
        return cls({name: Moments(*moments) for name, moments in zip(columns, stats)})

    def scaled(self, name: str) -> Column:
        """Return the standardised column, preserving nulls."""
        mean, stddev = self.moments[name]
        return F.expr(
            f"(double({quoted(name)}) - {literal(mean)}) / {literal(stddev or 1.0)}"
        )

    def all_scaled(self) -> list[Column]:
        """Return all standardised columns in the order they were fitted."""
        return [self.scaled(name) for name in self.moments]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for each column."""
        return df.withColumns(
            {f"{name}_scaled": self.scaled(name) for name in self.moments}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means and standard deviations to a single JSON file."""
        payload = {name: moments._asdict() for name, moments in self.moments.items()}
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a saved scaler."""
        payload = files.read_json(spark, path)
        return cls({name: Moments(**moments) for name, moments in payload.items()})


def _moments(column: str, weight: str | None) -> str:
    """Build SQL for an array of the column's mean and population standard deviation."""
    value = f"double({column})"
    if weight is None:
        mean = f"avg({value})"
        stddev = f"stddev_pop({value})"
    else:
        total_weight = f"sum({weight}) FILTER (WHERE {value} IS NOT NULL)"
        mean = f"sum({weight} * {value}) / {total_weight}"
        mean_square = f"sum({weight} * {value} * {value}) / {total_weight}"
        stddev = f"sqrt(abs({mean_square} - pow({mean}, 2)))"
    # Special-case constant columns: floating-point error would give them a non-zero variance.
    return f"if(min({value}) = max({value}), array(min({value}), 0), array({mean}, {stddev}))"

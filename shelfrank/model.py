"""Data classes shared between jobs. Anything that scales with the input is stored as a DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.config import ALS_RANK
from shelfrank.frames import run_concurrently, union_with_source
from shelfrank.schemas import SIDES, SPLIT_NAMES


@dataclass(frozen=True)
class ALSParams:
    """Hyperparameters for implicit-feedback ALS matrix factorization."""

    reg: float = 0.1
    alpha: float = 1.0
    rank: int = ALS_RANK

    def __post_init__(self) -> None:
        if self.reg <= 0 or self.alpha < 0 or self.rank < 1:
            raise ValueError(
                f"reg and rank must be positive and alpha must not be negative: {self}"
            )


@dataclass(frozen=True)
class Splits:
    """Train, validation and test splits of the interactions."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SPLIT_NAMES}

    def stacked(self, column: str = "split_name") -> DataFrame:
        """Union all splits, recording each row's split name in ``column``."""
        return union_with_source(self.by_name(), column)

    def held_out(self) -> DataFrame:
        """Union the validation and test splits, adding a ``split_name`` column."""
        return union_with_source(
            {"validation": self.validation, "test": self.test}, "split_name"
        )

    def register_views(self) -> None:
        """Register the splits as the temporary views ``train``, ``validation`` and ``test``."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the split views."""
        self.register_views()
        return self.train.sparkSession.sql(statement)


@dataclass(frozen=True)
class Sides:
    """A pair of corresponding DataFrames, one for users and one for books."""

    user: DataFrame
    book: DataFrame

    @classmethod
    def build(cls, build_side: Callable[[str], DataFrame]) -> "Sides":
        return cls(*(build_side(side) for side in SIDES))

    @classmethod
    def build_concurrently(
        cls, spark: SparkSession, build_side: Callable[[str], DataFrame]
    ) -> "Sides":
        """Build both sides concurrently. Use instead of ``build`` when ``build_side`` triggers Spark jobs."""
        return cls(
            *run_concurrently(spark, [partial(build_side, side) for side in SIDES])
        )

    def __getitem__(self, side: str) -> DataFrame:
        return getattr(self, side)


@dataclass(frozen=True)
class Model:
    """ID-to-label mappings ``(<side>_id, <side>_label)`` and factor vectors ``(id, features)`` keyed by label.

    An ID is *known* if it has a label and that label has a vector. The *score* of a user-book pair is
    the dot product of their vectors.
    """

    labels: Sides
    factors: Sides

    def vectors(self, side: str) -> DataFrame:
        """Return all factor vectors for one side as ``(<side>_label, features)``."""
        return self.factors[side].select(col("id").alias(f"{side}_label"), "features")

    def known(self, side: str) -> DataFrame:
        """Return the known IDs for one side as ``(<side>_label, <side>_id, features)``."""
        return self.labels[side].join(self.vectors(side), f"{side}_label")

    def by_id(self, side: str) -> DataFrame:
        """Return the known IDs in the search input schema ``(id, tie, features)``, with the label as tie-breaker."""
        known_df = self.known(side).select(f"{side}_id", f"{side}_label", "features")
        return known_df.toDF("id", "tie", "features")

    def known_labels(self) -> Sides:
        """Return the ID-to-label mappings, filtered to known IDs."""
        return Sides.build(
            lambda side: self.known(side).select(f"{side}_id", f"{side}_label")
        )

"""Linear models fitted by Spark ML, stored as named weights and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.session import create_literal_df

# Round fitted values so that task completion order cannot affect predictions.
PARAMETER_DECIMALS = 6
INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> Self:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        weights = (
            round(float(weight), PARAMETER_DECIMALS) for weight in model.coefficients
        )
        return cls(
            round(model.intercept, PARAMETER_DECIMALS), dict(zip(feature_cols, weights))
        )

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by :meth:`to_table`."""
        weights = dict(weights_df.collect())
        return cls(weights.pop(INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(INTERCEPT, self.intercept), *self.weights.items()]
        return create_literal_df(spark, rows, "feature string, weight double")

    def score(self) -> Column:
        terms = (
            col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return sum(terms, lit(self.intercept))

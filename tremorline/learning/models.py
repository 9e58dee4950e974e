"""Shared model utilities: the holdout split, linear fits, group effects and persistence."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, least, lit

from tremorline.sources.folders import Folder

_PARAMETERS = "parameters.json"
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class Model:
    """A fitted model's parameters and lookup tables of per-station or per-cell terms.

    Predictions are column expressions and joins over these, so scoring runs natively in Spark
    and a saved model can be inspected with standard tools.
    """

    parameters: Mapping
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model atomically to a new directory."""
        schemas = {name: table.schema.toDDL() for name, table in self.tables.items()}
        with Folder(spark, path).publishing() as staging:
            for name, table in self.tables.items():
                table.write.parquet((staging / name).path)
            metadata = {"parameters": self.parameters, "tables": schemas}
            staging.write_note(_PARAMETERS, json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Folder(spark, path).read_note(_PARAMETERS))
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in metadata["tables"].items()
        }
        return cls(metadata["parameters"], tables)


def is_held_out() -> Column:
    """Return true for events in the 20% holdout set, which must not be used for training."""
    return col("event_id") % 5 == 0


def clip_and_fill(value: Column, low: float, high: float, default: float) -> Column:
    """Fill nulls with ``default`` and clip the result to ``[low, high]``."""
    return least(greatest(coalesce(value, lit(default)), lit(low)), lit(high))


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    estimator: Predictor | None = None,
) -> dict[str, float]:
    """Fit an MLlib linear model and return its coefficients by feature name.

    Returns an empty dict if ``df`` is empty. The default estimator is lightly regularised least
    squares, solved in a single pass.
    """
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    examples = df.select(vector.alias("features"), label.cast("double").alias("label"))
    if examples.isEmpty():
        return {}
    model = (estimator or LinearRegression(solver="normal", regParam=1e-6)).fit(
        examples
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }


def apply_linear(
    coefficients: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Evaluate the linear predictor using coefficients from :func:`fit_linear`."""
    terms = (
        coefficients.get(name, 0.0) * value.cast("double")
        for name, value in features.items()
    )
    return sum(terms, lit(coefficients.get(_INTERCEPT, 0.0)))


def fit_group_effects(
    df: DataFrame,
    keys: Sequence[str],
    residual: Column,
    output_col: str,
    caution: float = 3.0,
) -> DataFrame:
    """Return each group's mean residual, shrunk toward zero with pseudocount ``caution``."""
    return df.groupBy(*keys).agg(
        (F.sum(residual) / (count(residual) + caution)).alias(output_col)
    )

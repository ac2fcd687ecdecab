"""A single recurrent forecaster shared by all symbols, with per-symbol scaling."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.numbers import dot
from tickertone.functions.sql import with_columns, to_aliased_columns
from tickertone.models.recurrent import Forecaster, TrainingConfig, fit_forecaster
from tickertone.sources.tables import Table, TableSpec, read_table
from tickertone.workspace import materialize

DEFAULT_TRAINING_CONFIG = TrainingConfig(
    batch_size=64, epochs=6, epochs_per_mix=2, min_shards=8, learning_rate=0.005
)

# Network parameter rows have a null symbol; each symbol has one row with its scale.
MODEL_TABLE = TableSpec(
    {"part": "string", "symbol": "string", "numbers": "array<double>"}
)

_SCALED_INPUTS_EXPR = "transform(x, value -> nvl(try_divide(value, scale), 0))"


@dataclass(frozen=True)
class PooledForecaster:
    """A univariate forecaster and the ``scale`` of each ``symbol`` in its training data."""

    forecaster: Forecaster
    scales: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        steps: int,
        training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> "PooledForecaster":
        """Fit to samples normalised by the root mean square of their symbol's labels."""
        scales = materialize(
            train_df.groupBy("symbol").agg(
                *to_aliased_columns(scale="sqrt(avg(label * label))")
            )
        )
        scaled_df = with_columns(
            train_df.join(scales, "symbol"),
            x=_SCALED_INPUTS_EXPR,
            label="nvl(try_divide(label, scale), 0)",
        )
        return cls(
            fit_forecaster(scaled_df, ["symbol", "bucket"], steps, 1, training), scales
        )

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen symbols are scaled by each sample's input RMS."""
        input_rms_expr = f"sqrt({dot('x', 'x')} / size(x))"
        joined_df = samples.join(self.scales, "symbol", "left")
        scaled_df = with_columns(joined_df, scale=f"nvl(scale, {input_rms_expr})")
        scored_df = scaled_df.withColumn(
            "prediction", self.forecaster.prediction(_SCALED_INPUTS_EXPR)
        )
        return with_columns(scored_df, prediction="prediction * scale").drop("scale")

    def save(self, path: str) -> None:
        """Overwrite the model at ``path``, saving the network and scales in a single write."""
        spark = self.scales.sparkSession
        parts = self.forecaster.to_parts()
        network_df = spark.createDataFrame(
            pa.table({"part": list(parts), "numbers": list(parts.values())})
        )
        scales = self.scales.selectExpr(
            "'scale' AS part", "symbol", "array(scale) AS numbers"
        )
        model_df = scales.unionByName(network_df, allowMissingColumns=True)
        Table(spark, path, MODEL_TABLE).overwrite(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledForecaster":
        model_df = read_table(spark, path, MODEL_TABLE)
        parts = dict(
            model_df.filter("symbol IS NULL").select("part", "numbers").collect()
        )
        scales = model_df.filter("symbol IS NOT NULL").selectExpr(
            "symbol", "numbers[0] AS scale"
        )
        return cls(Forecaster.from_parts(parts), scales)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return not Table(spark, path, MODEL_TABLE).is_empty()

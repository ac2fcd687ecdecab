"""Ridge regression on panel samples, a simpler alternative to the neural network."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tickertone.functions.numbers import dot
from tickertone.functions.sql import with_columns, numbers
from tickertone.models.arrays import from_matrix, to_matrix
from tickertone.workspace import materialize

# Maximum number of unknowns for a direct solve, which caps the square matrix at 72 MB.
MAX_UNKNOWNS = 3000

INPUTS_PER_BLOCK = 1024


def ridge_predictions(samples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression on the train split and predict every sample.

    Returns ``bucket``, ``split``, ``label`` and ``prediction``. The fit minimises the mean squared
    error plus ``penalty`` times the sum of squared weights, on features scaled by their population
    standard deviation. Constant features are ignored.
    """
    stat_exprs = "count(*)", "nvl(avg(label), 0)", "stddev_pop(label)"
    n_train, mean, stddev = (
        samples.filter("split = 'train'").selectExpr(*stat_exprs).first()
    )
    if not stddev:
        return samples.selectExpr(
            "bucket", "split", "label", f"{mean!r}D AS prediction"
        )
    scaled = with_columns(samples, scaled_label=f"(label - {mean!r}D) / {stddev!r}D")
    solve = _solve_dual if n_train <= MAX_UNKNOWNS else _solve_primal
    return solve(scaled, n_train, penalty).selectExpr(
        "bucket",
        "split",
        "label",
        f"{mean!r}D + {stddev!r}D * scaled_prediction AS prediction",
    )


def _solve_dual(samples: DataFrame, n_train: int, penalty: float) -> DataFrame:
    """Solve the dual form, which has one unknown per training sample.

    Suits a short history with any number of symbols. Each task standardises one block of features
    and computes the samples' inner products over that block.
    """

    def compute_inner_products(block: pa.Table) -> pa.Table:
        block = block.sort_by("moment")
        x = to_matrix(block["x"])
        is_train = block["split"].to_numpy() == "train"
        x_train = x[is_train]
        stddev = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
        x_scaled = (x - x_train.mean(axis=0)) / stddev
        products = from_matrix(x_scaled @ x_scaled[is_train].T)
        return pa.table({"moment": block["moment"], "products": products})

    def sum_inner_products(partials: pa.Table) -> pa.Table:
        total = from_matrix(to_matrix(partials["products"]).sum(axis=0, keepdims=True))
        return pa.table({"moment": partials["moment"][:1], "products": total})

    schema = "moment bigint, products array<double>"
    keyed = with_columns(samples, moment="unix_micros(bucket)")
    starts = keyed.selectExpr(
        "*", f"explode(sequence(1, size(x), {INPUTS_PER_BLOCK})) AS start"
    )
    blocks = starts.selectExpr(
        "start", "moment", "split", f"slice(x, start, {INPUTS_PER_BLOCK}) x"
    )
    partial_sums = blocks.groupBy("start").applyInArrow(compute_inner_products, schema)
    sums = partial_sums.groupBy("moment").applyInArrow(sum_inner_products, schema)
    kernel = materialize(keyed.drop("x").join(sums, "moment"))

    train_kernel = kernel.filter("split = 'train'").toArrow().sort_by("moment")
    gram = to_matrix(train_kernel["products"]) + n_train * penalty * np.eye(n_train)
    weights = np.linalg.solve(gram, train_kernel["scaled_label"].to_numpy())
    return with_columns(kernel, scaled_prediction=dot("products", numbers(weights)))


def _solve_primal(samples: DataFrame, n_train: int, penalty: float) -> DataFrame:
    """Solve the primal form with MLlib. It has one unknown per feature and suits a long history.

    MLlib scales features by the sample standard deviation, and its iterative solver does the same
    for the label. The penalty is adjusted to match scaling by the population standard deviation.
    """
    vectors = samples.withColumn("inputs", array_to_vector("x"))
    train = vectors.filter("split = 'train'")
    scaler = StandardScaler(withMean=True, inputCol="inputs", outputCol="features").fit(
        train
    )
    use_direct_solver = len(scaler.mean) <= MAX_UNKNOWNS
    stddev_correction = math.sqrt((n_train - 1) / n_train)
    regression = LinearRegression(
        labelCol="scaled_label",
        predictionCol="scaled_prediction",
        regParam=penalty
        * (stddev_correction**2 if use_direct_solver else stddev_correction),
        solver="normal" if use_direct_solver else "l-bfgs",
        standardization=False,
        tol=1e-15,
        maxIter=1000,
    )
    return regression.fit(scaler.transform(train)).transform(scaler.transform(vectors))

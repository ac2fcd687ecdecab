"""An LSTM forecaster trained with RMSprop on sharded samples."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tickertone.functions.sql import to_aliased_columns
from tickertone.models.inputs import Inputs, input_arrays, input_columns
from tickertone.models.lstm import Network
from tickertone.models.mixing import Arrays, Parameters, Shards

log = logging.getLogger(__name__)

# RMSprop's decay rate for squared gradients, and the epsilon that prevents division by zero.
DECAY, EPSILON = 0.9, 1e-7

# Approximate number of input and gate values per prediction batch, sized to fit in the CPU cache.
VALUES_PER_PREDICTION = 200_000

# An output of magnitude 1 corresponds to this multiple of the root mean square of the labels.
LABEL_RANGE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters, independent of data volume.

    Replicas from at least ``min_shards`` shards are averaged every ``epochs_per_mix`` epochs.
    More shards are used only when per-task memory limits require it.
    """

    units: int = 32
    batch_size: int = 15
    epochs: int = 50
    epochs_per_mix: int = 10
    min_shards: int = 4
    learning_rate: float = 0.001
    seed: int = 0

    def schedule(self) -> list[range]:
        """Return the range of one-based epochs in each averaging round."""
        epochs = range(1, self.epochs + 1)
        stride = self.epochs_per_mix
        return [
            epochs[start : start + stride] for start in range(0, self.epochs, stride)
        ]


@dataclass(frozen=True)
class Forecaster:
    """A network with its weights and the training statistics that scale its inputs and output."""

    network: Network
    weights: np.ndarray
    input_mean: np.ndarray
    input_gain: np.ndarray
    label_scale: float

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column in the same units as the label."""
        return samples.withColumn(
            "prediction", self.prediction(*input_columns(samples))
        )

    def prediction(self, *input_exprs: str) -> Column:
        """Build a prediction column from expressions for ``x`` and, if sparse, ``x_at``."""

        @arrow_udf("double")
        def forecast(*columns: pa.Array) -> pa.Array:
            outputs = self.outputs(
                self.weights.astype(np.float64), self.inputs(*columns)
            )
            return pa.array(outputs * self.label_scale)

        return forecast(*map(expr, input_exprs))

    def inputs(self, *columns: pa.Array) -> Inputs:
        return Inputs(self.network.steps * self.network.features, *columns)

    def outputs(self, weights: np.ndarray, inputs: Inputs) -> np.ndarray:
        n_values = len(inputs) * (
            inputs.width + self.network.steps * 4 * self.network.units
        )
        n_batches = min(len(inputs), math.ceil(n_values / VALUES_PER_PREDICTION))
        batches = map(inputs.dense, np.array_split(np.arange(len(inputs)), n_batches))
        return np.concatenate(
            [self.network.predict(weights, self.scale(x)) for x in batches]
        )

    def scale(self, x: np.ndarray) -> np.ndarray:
        """Reshape flat inputs to (samples, steps, features) and scale each feature."""
        sequences = x.reshape(len(x), self.network.steps, self.network.features)
        return (sequences - self.input_mean) * self.input_gain

    def to_parts(self) -> dict[str, list[float]]:
        """Serialize the model as named lists of floats."""
        return {
            "network": [float(size) for size in astuple(self.network)],
            "weights": self.weights.tolist(),
            "input_mean": self.input_mean.tolist(),
            "input_gain": self.input_gain.tolist(),
            "label_scale": [self.label_scale],
        }

    @classmethod
    def from_parts(cls, parts: Mapping[str, Sequence[float]]) -> "Forecaster":
        return cls(
            Network(*map(int, parts["network"])),
            *(
                np.float32(parts[name])
                for name in ("weights", "input_mean", "input_gain")
            ),
            label_scale=parts["label_scale"][0],
        )


@dataclass(frozen=True)
class Snapshots:
    """Per-epoch snapshots of a forecaster. The weights stay on the cluster."""

    model: Forecaster
    epochs: range
    parameters: Parameters

    def predict(self, shards: Shards, *columns: str) -> DataFrame:
        """Return one row per sample and ``epoch``, with ``columns`` and the ``prediction``."""
        model, epochs = self.model, self.epochs

        def predict_shard(_: int, samples: pa.RecordBatch, weights: Arrays) -> pa.Table:
            inputs = model.inputs(*input_arrays(samples))
            batches = []
            for epoch in epochs:
                outputs = model.outputs(
                    weights[_epoch_weights_key(epoch)].astype(np.float64), inputs
                )
                batch = {name: samples[name] for name in columns}
                batch["epoch"] = np.full(len(outputs), epoch, np.int32)
                batch["prediction"] = outputs * model.label_scale
                batches.append(pa.record_batch(batch))
            return pa.Table.from_batches(batches)

        schema = f"{shards.samples.select(*columns).schema.toDDL()}, epoch int, prediction double"
        weights = self.parameters.only(*map(_epoch_weights_key, epochs))
        return shards.with_parameters(weights).apply(predict_shard, schema)


Monitor = Callable[[Snapshots], None]


def fit_forecaster(
    train_df: DataFrame,
    key_cols: Sequence[str],
    steps: int,
    features: int,
    training: TrainingConfig = TrainingConfig(),
    monitor: Monitor | None = None,
) -> Forecaster:
    """Train with squared error loss on samples that have a unique key, inputs and a ``label``.

    The loss is logged after each averaging round. The optional ``monitor`` callback then receives
    the averaged weights for every epoch in that round; monitoring does not affect training.
    Training state stays on the cluster until the final weights are collected.
    """
    network = Network(steps, features, training.units)
    model, n_samples, n_values = _init_forecaster(train_df, network)
    if not n_samples or not training.schedule():
        return replace(model, weights=network.initial_weights(training.seed))
    with Shards.deal(
        train_df, key_cols, n_samples, n_values, training.min_shards
    ) as shards:
        for epochs in training.schedule():
            averaged_params = shards.mix(
                partial(_train_shard, model, training, epochs, bool(monitor))
            )
            loss = float(averaged_params.fetch("loss")[0]) * model.label_scale**2
            log.info("Epoch %d: the shards' train MSE is %g", epochs[-1], loss)
            if monitor:
                monitor(Snapshots(model, epochs, averaged_params))
            shards = shards.with_parameters(
                averaged_params.only(_epoch_weights_key(epochs[-1]), "sizes")
            )
    return replace(
        model, weights=averaged_params.fetch(_epoch_weights_key(training.epochs))
    )


def _epoch_weights_key(epoch: int) -> str:
    return f"weights_{epoch}"


def _init_forecaster(
    train_df: DataFrame, network: Network
) -> tuple[Forecaster, int, int]:
    """Return a forecaster without weights, the sample count and the number of stored input values.

    Each feature is standardised over all steps, treating missing entries as 0. Features are scaled
    down as their number grows, so that their sum can't saturate the gates. Values are not clipped.
    """
    index_expr = "x_at[place]" if "x_at" in train_df.columns else "place"
    exploded_df = train_df.selectExpr("*", "posexplode(x) AS (place, value)")
    features_df = exploded_df.selectExpr(
        f"{index_expr} % {max(network.features, 1)} AS feature", "value"
    )
    labels_df = train_df.selectExpr(f"{network.features} AS feature", "label AS value")
    moments = to_aliased_columns(
        n="count(*)", mean="avg(value)", variance="var_pop(value)"
    )
    stats_table = (
        features_df.union(labels_df).groupBy("feature").agg(*moments).toArrow()
    )
    n, mean, variance = stats = np.zeros((3, network.features + 1))
    stats[:, stats_table["feature"].to_numpy()] = [
        column.to_numpy() for column in stats_table.columns[1:]
    ]

    density = n[:-1] / max(n[-1] * network.steps, 1)
    input_mean = density * mean[:-1]
    input_std = np.sqrt(density * (variance[:-1] + (1 - density) * mean[:-1] ** 2))
    damping = math.sqrt(network.units / (network.units + network.features))
    input_gain = damping / np.where(
        input_std > 1e-6 * np.abs(input_mean), input_std, np.inf
    )
    # Round to float32 to drop the low-order digits, which depend on summation order.
    label_scale = LABEL_RANGE * float(
        np.float32(math.sqrt(variance[-1] + mean[-1] ** 2))
    )
    model = Forecaster(
        network,
        np.float32([]),
        np.float32(input_mean),
        np.float32(input_gain),
        label_scale,
    )
    return model, int(n[-1]), int(n[:-1].sum())


def _train_shard(
    model: Forecaster,
    training: TrainingConfig,
    epochs: range,
    every_epoch: bool,
    shard: int,
    samples: pa.RecordBatch,
    state: Arrays,
) -> Arrays:
    """Run RMSprop on one shard, resuming from the weights and running gradient RMS in ``state``.

    If ``state`` is empty, weights are initialised from the seed. Returns the loss, the weights after
    the last epoch (or after each epoch if ``every_epoch``) and the gradient RMS as ``sizes``.
    """
    if state:
        weights = state[_epoch_weights_key(epochs[0] - 1)]
        mean_square = state["sizes"] ** 2
    else:
        weights = model.network.initial_weights(training.seed)
        mean_square = np.zeros_like(weights)
    inputs = model.inputs(*input_arrays(samples))
    snapshots = {}
    y = np.float32(samples["label"].to_numpy() / (model.label_scale or 1.0))
    for epoch in epochs:
        shuffled_indices = np.random.default_rng(
            [training.seed, shard, epoch]
        ).permutation(len(y))
        for start in range(0, len(y), training.batch_size):
            batch_indices = shuffled_indices[start : start + training.batch_size]
            x = np.float32(model.scale(inputs.dense(batch_indices)))
            gradient = model.network.gradient(weights, x, y[batch_indices])
            mean_square = DECAY * mean_square + (1 - DECAY) * gradient**2
            weights -= (
                training.learning_rate * gradient / (np.sqrt(mean_square) + EPSILON)
            )
        if every_epoch or epoch == epochs[-1]:
            snapshots[_epoch_weights_key(epoch)] = weights.copy()
    loss = np.mean((model.outputs(weights, inputs) - y) ** 2)
    return {"loss": np.float32([loss]), **snapshots, "sizes": np.sqrt(mean_square)}

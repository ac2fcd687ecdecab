"""A small causal self-attention network (Vaswani et al. 2017) for next-token prediction.

A window is a row of input tokens. Its trailing positions each predict a target, and earlier ones
only provide context. One masked attention head with a learned relative position bias is followed by
a feed-forward layer, both with residual connections. With a single head, the key and value
projections can be absorbed into the query and output projections.

Token ids are ordered by descending frequency and grouped into classes. A hierarchical softmax
predicts the class, then the token within it (Goodman 2001), which is exactly normalised at a
fraction of the cost of a full softmax.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np

from tickertone.llm.fitting import Weights
from tickertone.llm.scratch import Scratch

NO_TARGET = -1

# Batches are processed in chunks of these sizes so that the arrays fit in the CPU cache.
_WINDOWS_PER_PASS, _MAX_ODDS = 64, 56_000

_VECTOR_FLOATS = 16
_DENSE_LAYERS = ("query", "mix", "expand", "contract")

Result = TypeVar("Result")


@dataclass(frozen=True)
class Network:
    """A next-token model, defined by its weights and token class boundaries.

    Class ``c`` holds the tokens from ``class_offsets[c]`` up to ``class_offsets[c + 1]``.
    Instances are not thread-safe because scratch buffers are reused across batches.
    """

    weights: Weights
    class_offsets: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, width: int, window: int, seed: int
    ) -> "Network":
        """Initialise a network that approximates the unigram distribution of ``counts``."""
        token_probs = counts / counts.sum()
        offsets = _class_offsets(token_probs)
        class_probs = np.add.reduceat(token_probs, offsets[:-1])
        normal = np.random.default_rng(seed).normal
        weights = {
            "embedding": normal(0, 0.2, (len(counts), width)),
            "query": normal(0, 0.1, (width, width)),
            "distance": -np.abs(np.arange(window) - 1.0)[:, None] ** 0.5,
            "mix": normal(0, width**-0.5, (width, width)),
            "expand": normal(0, width**-0.5, (width, 2 * width)),
            "contract": normal(0, 0.1, (2 * width, width)),
            "class": normal(0, 0.1, (len(class_probs), width)),
            "class_bias": np.log(class_probs)[:, None],
            "token": normal(0, 0.1, (len(counts), width)),
            "token_bias": np.log(
                token_probs / np.repeat(class_probs, np.diff(offsets))
            )[:, None],
        }
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()}, offsets
        )

    def as_vector(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "Network":
        """Return a network of the same shape with weights copied from a flat vector."""
        parts = np.split(
            vector, np.cumsum([array.size for array in self.weights.values()])[:-1]
        )
        weights = {
            name: part.reshape(array.shape).astype(array.dtype)
            for (name, array), part in zip(self.weights.items(), parts)
        }
        return Network(weights, self.class_offsets)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for ``NO_TARGET``."""

        def compute(layers: _Layers, output_layer: _Choices) -> np.ndarray:
            hidden = layers.vectors("hidden", targets)
            for microbatch in _microbatch_slices(len(inputs)):
                layers.run(
                    inputs[microbatch], hidden[microbatch], self._scratch.part(0)
                )
            return output_layer.log_probabilities(hidden)

        return self._without_overflow(compute, targets)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the summed negative log-likelihood."""

        def compute(layers: _Layers, output_layer: _Choices) -> Weights:
            gradients = {
                name: np.zeros_like(array) for name, array in self.weights.items()
            }
            hidden = layers.vectors("hidden", targets)
            d_embeds = layers.vectors("d_seen", inputs)
            backward_fns = [
                (
                    microbatch,
                    layers.run(
                        inputs[microbatch], hidden[microbatch], self._scratch.part(i)
                    ),
                )
                for i, microbatch in enumerate(_microbatch_slices(len(inputs)))
            ]
            get_d_hidden = output_layer.way_back(hidden, gradients)
            for microbatch, backward in reversed(backward_fns):
                backward(get_d_hidden(microbatch), d_embeds[microbatch], gradients)
            _sum_by_token(d_embeds, inputs, gradients["embedding"], self._scratch)
            return gradients

        return self._without_overflow(compute, targets)

    def _without_overflow(
        self, compute: Callable[["_Layers", "_Choices"], Result], targets: np.ndarray
    ) -> Result:
        """Run ``compute``, retrying with a numerically stable softmax on floating-point errors.

        Subtracting the maximum logit is slow, so it is only done for batches that need it.
        """

        def attempt(exp_config: _Powers) -> Result:
            layers = _Layers(self.weights, targets.shape[1], exp_config, self._scratch)
            return compute(layers, _Choices(self, targets, exp_config, self._scratch))

        try:
            with np.errstate(all="raise", under="ignore"):
                return attempt(self._powers)
        except FloatingPointError:
            return attempt(self._powers._replace(shifted=True))

    @cached_property
    def _scratch(self) -> Scratch:
        return Scratch(self.weights["embedding"].dtype)

    @cached_property
    def _powers(self) -> "_Powers":
        """Use ``exp2`` if NumPy has a SIMD kernel for it, which is twice as fast as ``exp``."""
        dispatch = np.lib.introspect.opt_func_info("^exp2$", "float32").get("exp2", {})
        if any(
            not loop["current"].startswith("baseline") for loop in dispatch.values()
        ):
            return _Powers(np.exp2, math.log2(math.e))
        return _Powers(np.exp, 1.0)


class _Powers(NamedTuple):
    """Softmax exponentiation settings. Logits are premultiplied by ``scale`` via the weights."""

    of: np.ufunc
    scale: float
    shifted: bool = False


class _Layers:
    """Embedding, attention and feed-forward layers that map input tokens to hidden states."""

    def __init__(
        self, weights: Weights, n_targets: int, exp_config: _Powers, scratch: Scratch
    ):
        window = len(weights["distance"])
        width = len(weights["query"])
        self._embedding = weights["embedding"]
        self._powers = exp_config
        self._scratch = scratch
        dense = weights | {"query": weights["query"] * exp_config.scale}
        self._dense = {name: scratch.copy(name, dense[name]) for name in _DENSE_LAYERS}
        self._turned = {
            name: scratch.copy(f"{name}.T", dense[name].T) for name in _DENSE_LAYERS
        }
        distances = np.arange(window - n_targets, window)[:, None] - np.arange(window)
        self._distances = np.maximum(distances, 0)
        self._is_later = distances < 0
        position_weights = (
            np.exp(weights["distance"]).take(self._distances) * ~self._is_later
        )
        self._nearness = scratch.copy("nearness", position_weights)
        # For short rows, a matmul with ones sums and broadcasts faster than a reduction.
        self._ones = scratch.copy("ones", np.ones((window, width)))

    def vectors(self, name: str, tokens: np.ndarray) -> np.ndarray:
        """Return an uninitialised scratch buffer with one vector per token."""
        return self._scratch.empty(name, (*tokens.shape, self._embedding.shape[1]))

    def run(self, inputs: np.ndarray, hidden: np.ndarray, kept: Scratch) -> Callable:
        """Run the forward pass, writing each target's hidden state to ``hidden``.

        Returns a backward function that takes the hidden state gradients, writes the input
        embedding gradients and accumulates the weight gradients. It relies on the activations
        saved in ``kept``.
        """
        dense = self._dense
        dense_t = self._turned
        exp_config = self._powers
        scratch = self._scratch
        (window, width), n_targets = self._ones.shape, hidden.shape[1]
        batch_shape = (len(inputs), n_targets, -1)
        flat_shape = (-1, width)
        embeds = kept.rows_at("seen", self._embedding, inputs)
        query_embeds = kept.copy("own", embeds[:, -n_targets:]).reshape(flat_shape)
        keys = kept.copy("keys", embeds.swapaxes(1, 2))
        queries = kept.product("queries", query_embeds, dense["query"]).reshape(
            batch_shape
        )
        scores = kept.product("scores", queries, keys)
        if exp_config.shifted:
            scores[:, self._is_later] = -np.inf
            scores -= scores.max(axis=2, keepdims=True)
        exp_scores = exp_config.of(scores, scores)
        exp_scores *= self._nearness
        exp_sums = kept.product("totals", exp_scores.reshape(-1, window), self._ones)
        context = kept.product("context", exp_scores, embeds).reshape(flat_shape)
        context /= exp_sums
        attn_output = kept.product("mixed", context, dense["mix"])
        attn_output += query_embeds
        activations = kept.product("active", attn_output, dense["expand"])
        activations.clip(0, np.inf, out=activations)
        hidden = np.matmul(activations, dense["contract"], hidden.reshape(flat_shape))
        hidden += attn_output

        def backward(
            d_hidden: np.ndarray, d_embeds: np.ndarray, gradients: Weights
        ) -> None:
            d_hidden = d_hidden.reshape(flat_shape)
            relu_mask = activations > 0
            gradients["contract"] += (d_hidden.T @ activations).T
            d_activations = np.matmul(d_hidden, dense_t["contract"], activations)
            d_activations *= relu_mask
            gradients["expand"] += attn_output.T @ d_activations
            d_attn_output = np.matmul(d_activations, dense_t["expand"], attn_output)
            d_attn_output += d_hidden
            gradients["mix"] += context.T @ d_attn_output

            d_weighted = np.matmul(d_attn_output, dense_t["mix"], d_hidden)
            d_weighted /= exp_sums
            np.matmul(
                exp_scores.swapaxes(1, 2), d_weighted.reshape(batch_shape), d_embeds
            )
            d_weighted *= 1 / exp_config.scale
            d_scores = scratch.product(
                "d_scores", d_weighted.reshape(batch_shape), keys
            )
            d_weighted *= context
            expected_grad = scratch.product(
                "term", d_weighted, self._ones.reshape(width, -1)
            )
            d_scores -= expected_grad.reshape(batch_shape)
            d_scores *= exp_scores
            d_pos_bias = exp_config.scale * d_scores.sum(axis=0).ravel()
            gradients["distance"][:, 0] += np.bincount(
                self._distances.ravel(), d_pos_bias, window
            )
            d_embeds += scratch.product("term", d_scores.swapaxes(1, 2), queries)
            d_queries = np.matmul(d_scores, embeds, queries).reshape(flat_shape)
            gradients["query"] += exp_config.scale * (query_embeds.T @ d_queries)
            d_attn_output += scratch.product("term", d_queries, dense_t["query"])
            d_embeds[:, -n_targets:] += d_attn_output.reshape(batch_shape)

        return backward


class _ClassChunk(NamedTuple):
    """A chunk of targets that belong to class ``number``.

    ``places`` is their slice of the class-sorted targets, and ``vectors`` their hidden states.
    ``scores`` has one column per target, padded to a multiple of the SIMD width, and one row per
    class followed by one per token in this class. ``cells`` holds the flat indices of the target
    tokens in ``scores``.
    """

    number: int
    places: slice
    vectors: np.ndarray
    scores: np.ndarray
    cells: np.ndarray


class _Choices:
    """Hierarchical softmax output layer: a softmax over classes, then one within the class."""

    def __init__(
        self,
        network: Network,
        targets: np.ndarray,
        exp_config: _Powers,
        scratch: Scratch,
    ):
        self._weights = network.weights
        self._powers = exp_config
        self._scratch = scratch
        self._tokens = [
            slice(*bounds) for bounds in pairwise(network.class_offsets.tolist())
        ]
        self._n_classes = len(self._tokens)
        # ``NO_TARGET`` maps to a sentinel class that sorts last.
        class_ids = np.arange(self._n_classes + 1, dtype=np.uint8)
        classes = class_ids.repeat(np.append(np.diff(network.class_offsets), 1)).take(
            targets.ravel()
        )
        order = classes.argsort(kind="stable")
        self._starts = classes.searchsorted(class_ids, sorter=order).tolist()
        self._targets = targets.take(order)
        self._counting = np.arange(len(order))
        self._order = np.append(order, np.zeros(_VECTOR_FLOATS, order.dtype))
        self._places = np.empty(targets.shape, order.dtype)
        self._places.ravel()[order] = self._counting
        n_summands = max(len(order), network.class_offsets[-1])
        self._ones = np.ones(n_summands, self._weights["token"].dtype)

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(len(self._targets), hidden.dtype)
        for class_id, span, _, scores, indices in self._pieces(hidden):
            logits = (
                scores[class_id, : len(indices)] + scores.take(indices)
            ) / self._powers.scale
            (_, class_sums), (_, token_sums) = self._odds_and_totals(scores)
            log_probs[span] = logits - np.log(class_sums * token_sums)[: len(indices)]
        return log_probs.take(self._places)

    def way_back(
        self, hidden: np.ndarray, gradients: Weights
    ) -> Callable[[slice], np.ndarray]:
        """Run the backward pass, accumulating the output layer's weight gradients.

        Returns a function that looks up the hidden state gradients for a slice of windows.
        """
        weights = self._weights
        n_classes = self._n_classes
        d_hidden = self._scratch.empty("sorted", (len(self._targets), hidden.shape[-1]))
        d_hidden[self._starts[-1] :] = 0
        for class_id, span, vectors, scores, indices in self._pieces(hidden):
            for exp_scores, exp_sums in self._odds_and_totals(scores):
                exp_scores /= exp_sums
            scores[class_id] -= 1
            scores.ravel()[indices] -= 1
            d_scores = scores[:, : len(indices)]
            tokens = self._tokens[class_id]
            weight_rows = np.concatenate([weights["class"], weights["token"][tokens]])
            np.matmul(d_scores.T, weight_rows, d_hidden[span])
            d_weights = d_scores @ vectors
            d_biases = d_scores @ self._ones[: len(indices)]
            gradients["class"] += d_weights[:n_classes]
            gradients["class_bias"][:, 0] += d_biases[:n_classes]
            gradients["token"][tokens] += d_weights[n_classes:]
            gradients["token_bias"][tokens, 0] += d_biases[n_classes:]
        return lambda microbatch: self._scratch.rows_at(
            "d_hidden", d_hidden, self._places[microbatch]
        )

    def _pieces(self, hidden: np.ndarray) -> Iterator[_ClassChunk]:
        """Yield per-class chunks of targets, sized to hold at most ``_MAX_ODDS`` scores."""
        scratch = self._scratch
        hidden = hidden.reshape(-1, hidden.shape[-1])
        class_rows, token_rows = (
            np.hstack([self._weights[name], self._weights[f"{name}_bias"]])
            * self._powers.scale
            for name in ("class", "token")
        )
        for class_id, tokens in enumerate(self._tokens):
            weight_rows = np.concatenate([class_rows, token_rows[tokens]])
            class_start, class_end = self._starts[class_id : class_id + 2]
            chunk_size = (
                max(1, _MAX_ODDS // (len(weight_rows) * _VECTOR_FLOATS))
                * _VECTOR_FLOATS
            )
            for start in range(class_start, class_end, chunk_size):
                n_targets = min(chunk_size, class_end - start)
                n_columns = n_targets + -n_targets % _VECTOR_FLOATS
                vectors = scratch.rows_at(
                    "vectors", hidden, self._order[start : start + n_columns]
                )
                columns = scratch.empty("columns", (weight_rows.shape[1], n_columns))
                columns[:-1], columns[-1] = vectors.T, 1
                span = slice(start, start + n_targets)
                target_rows = self._targets[span] + (self._n_classes - tokens.start)
                indices = target_rows * n_columns + self._counting[:n_targets]
                scores = scratch.product("scores", weight_rows, columns)
                if self._powers.shifted:
                    for logits in self._softmaxes(scores):
                        logits -= logits.max(axis=0)
                yield _ClassChunk(class_id, span, vectors[:n_targets], scores, indices)

    def _odds_and_totals(
        self, scores: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Exponentiate ``scores`` in place and return each softmax's rows and column sums."""
        self._powers.of(scores, scores)
        return [
            (exps, self._ones[: len(exps)] @ exps) for exps in self._softmaxes(scores)
        ]

    def _softmaxes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return scores[: self._n_classes], scores[self._n_classes :]


def _microbatch_slices(n_windows: int) -> list[slice]:
    starts = range(0, n_windows, _WINDOWS_PER_PASS)
    return [slice(start, start + _WINDOWS_PER_PASS) for start in starts]


def _sum_by_token(
    d_embeds: np.ndarray, inputs: np.ndarray, sums: np.ndarray, scratch: Scratch
) -> None:
    tokens = inputs.ravel().astype(np.min_scalar_type(len(sums)))
    order = tokens.argsort(kind="stable")
    tokens = tokens.take(order)
    sorted_grads = scratch.rows_at("sorted", d_embeds.reshape(len(order), -1), order)
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    sums[tokens[starts]] = np.add.reduceat(sorted_grads, starts)


def _class_offsets(token_probs: np.ndarray) -> np.ndarray:
    """Return class boundaries that give each class an equal sum of square-root frequencies.

    This split is the fastest to evaluate (Zweig and Makarychev 2013). Boundaries are aligned to
    the SIMD width.
    """
    cum_sqrt = np.cumsum(np.sqrt(token_probs))
    n_classes = min(255, int(np.ceil(cum_sqrt[-1] / 2)))
    starts = np.searchsorted(
        cum_sqrt, np.arange(n_classes) * cum_sqrt[-1] / n_classes, "right"
    )
    return np.unique([*(starts // _VECTOR_FLOATS * _VECTOR_FLOATS), len(token_probs)])

"""Inference with a user-supplied, pretrained five-class sentence classifier in ONNX format.

Executors need ``onnxruntime`` and ``tokenizers``; nothing else in the library requires them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tickertone.functions.sentences import NEUTRAL, VERY_POSITIVE
from tickertone.sources.files import qualify_path, read_bytes

TOKENS_PER_CALL = 16_384


@dataclass(frozen=True)
class PretrainedModel:
    """A folder that all executors can read, with ``model.onnx`` and ``tokenizer.json``.

    The model takes ``input_ids`` and, if it likes, ``attention_mask`` and ``token_type_ids``. It
    returns five logits per row, from very negative to very positive. ``max_tokens`` is the longest
    row that it can take, or None if it has no limit.
    """

    folder: str
    max_tokens: int | None = 512

    def classes(self, sentences: str) -> Column:
        """Classify each sentence in an array expression. The model is loaded once per task."""
        folder = qualify_path(SparkSession.active(), self.folder)

        @arrow_udf("array<int>")
        def sentence_classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, session = self._load(folder)
            for batch in batches:
                encoded = batch.values.dictionary_encode()
                dictionary_classes = classify_batch(
                    encoded.dictionary.to_pylist(), tokenizer, session
                )
                classes = pa.array(dictionary_classes, pa.int32()).take(encoded.indices)
                yield pa.ListArray.from_arrays(batch.offsets, classes)

        return sentence_classes(expr(sentences))

    def _load(self, folder: str):
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(read_bytes(f"{folder}/tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self.max_tokens:
            # Truncated tokens are returned as overflow windows.
            tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model_bytes = read_bytes(f"{folder}/model.onnx")
        return tokenizer, onnxruntime.InferenceSession(model_bytes, options)


def classify_batch(sentences: Sequence[str], tokenizer, session) -> np.ndarray:
    """Return each sentence's predicted class, or neutral if it has no tokens.

    Sentences over the model's length limit are split into windows whose logits are summed, weighted
    by window length. Windows of similar length are batched together to reduce padding.
    """
    windows = [
        (sentence_index, window.ids)
        for sentence_index, encoding in enumerate(tokenizer.encode_batch(sentences))
        for window in (encoding, *encoding.overflowing)
        if len(window)
    ]
    windows.sort(key=lambda window: -len(window[1]))
    logit_sums = np.zeros((len(sentences), VERY_POSITIVE + 1))
    input_names = [model_input.name for model_input in session.get_inputs()]
    start = 0
    while start < len(windows):
        max_length = len(windows[start][1])
        sentence_indices, sequences = zip(
            *windows[start : start + max(1, TOKENS_PER_CALL // max_length)]
        )
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = np.arange(max_length) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(sequences)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": np.int64(mask),
            "token_type_ids": input_ids * 0,
        }
        logits = session.run(None, {name: inputs[name] for name in input_names})[0]
        np.add.at(logit_sums, list(sentence_indices), logits * lengths[:, None])
        start += len(sequences)
    return np.where(logit_sums.any(axis=1), logit_sums.argmax(axis=1), NEUTRAL)

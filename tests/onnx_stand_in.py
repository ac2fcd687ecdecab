"""A minimal ONNX stub that replaces a user-supplied model in tests.

It embeds each token as its polarity and returns the logits ``-|2 + sum - class|``, so its scores
must match the lexicon's. The graph is serialized by hand to avoid a test dependency on ``onnx``.
"""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def write_stub_model(folder: Path, lexicon: Mapping[str, int]) -> None:
    """Write ``tokenizer.json`` and ``model.onnx`` to the folder."""
    vocabulary = {word: token_id for token_id, word in enumerate(["[UNK]", *lexicon])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex("[^A-Za-z0-9]+"), " "), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(folder / "tokenizer.json"))
    (folder / "model.onnx").write_bytes(
        _encode_model(np.float32([0, *lexicon.values()]))
    )


def _encode_model(polarities: np.ndarray) -> bytes:
    nodes = [
        ("Gather", ["polarities", "input_ids"], "token_polarities"),
        ("ReduceSum", ["token_polarities", "token_axis"], "score"),
        ("Sub", ["score", "class_scores"], "offsets"),
        ("Abs", ["offsets"], "distances"),
        ("Neg", ["distances"], "logits"),
    ]
    initializers = [
        ("polarities", _FLOAT, polarities),
        ("token_axis", _INT64, np.int64([1])),
        ("class_scores", _FLOAT, np.float32([-2, -1, 0, 1, 2])),
    ]
    graph = _encode_message(
        *(
            (1, _encode_message(*((1, i) for i in inputs), (2, out), (4, op)))
            for op, inputs, out in nodes
        ),
        (2, "word polarities"),
        *(
            (
                5,
                _encode_message(
                    (1, len(values)), (2, dtype), (8, name), (9, values.tobytes())
                ),
            )
            for name, dtype, values in initializers
        ),
        (11, _encode_value_info("input_ids", _INT64, "tokens")),
        (12, _encode_value_info("logits", _FLOAT, "classes")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_value_info(name: str, dtype: int, column_dim: str) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((2, column_dim)))
    )
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, dtype), (2, shape)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )

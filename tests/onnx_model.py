"""A small untrained ONNX transformer, used as a test double for a sentence embedding model.

It has a WordPiece tokenizer, one masked self-attention layer and a projection to the output
dimension. The protobuf is serialized by hand, so only the runtime needs to be installed.
"""

import string
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7


class SmallTransformer:
    def __init__(self, word_vectors: dict[str, list[float]], width: int):
        rng = np.random.default_rng(0)
        alphabet = string.ascii_lowercase + string.digits
        tokens = [
            "[PAD]",
            "[UNK]",
            "[CLS]",
            "[SEP]",
            *alphabet,
            *(f"##{c}" for c in alphabet),
        ]
        vocabulary = {
            token: n for n, token in enumerate(dict.fromkeys([*tokens, *word_vectors]))
        }
        hidden_size = len(next(iter(word_vectors.values())))
        self.table = rng.normal(0, 0.01, (len(vocabulary), hidden_size)).astype(
            np.float32
        )
        self.table[[vocabulary[word] for word in word_vectors]] = list(
            word_vectors.values()
        )
        self.projection = rng.normal(0, width**-0.5, (hidden_size, width)).astype(
            np.float32
        )
        self.tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
        self.tokenizer.normalizer = normalizers.Lowercase()
        self.tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        self.tokenizer.post_processor = processors.BertProcessing(
            ("[SEP]", 3), ("[CLS]", 2)
        )

    def embed(self, token_ids: list[int]) -> np.ndarray:
        """Compute the reference embedding of a single, unbatched text in NumPy."""
        states = self.table[token_ids].astype(np.float64)
        attention = np.exp(states @ states.T)
        attention_output = attention / attention.sum(axis=1, keepdims=True) @ states
        return ((states + attention_output) @ self.projection).mean(axis=0)

    def files(self) -> dict[str, bytes]:
        return {
            "model.onnx": self._model(),
            "tokenizer.json": self.tokenizer.to_str().encode(),
        }

    def save(self, folder: Path) -> str:
        for name, content in self.files().items():
            (folder / name).write_bytes(content)
        return str(folder)

    def _model(self) -> bytes:
        initializers = {
            "table": self.table,
            "projection": self.projection,
            "penalties": np.array([-1e9, 0], dtype=np.float32),
            "middle": np.array([1], dtype=np.int64),
        }
        nodes = [
            _encode_node("Gather", ["table", "input_ids"], "states"),
            _encode_node("Transpose", ["states"], "keys", perm=[0, 2, 1]),
            _encode_node("MatMul", ["states", "keys"], "affinity"),
            _encode_node("Gather", ["penalties", "attention_mask"], "penalty"),
            _encode_node("Unsqueeze", ["penalty", "middle"], "penalty_per_key"),
            _encode_node("Add", ["affinity", "penalty_per_key"], "masked"),
            _encode_node("Softmax", ["masked"], "attention"),
            _encode_node("MatMul", ["attention", "states"], "attended"),
            _encode_node("Add", ["states", "attended"], "mixed"),
            _encode_node("MatMul", ["mixed", "projection"], "last_hidden_state"),
        ]
        graph = _encode_message(
            *((1, node) for node in nodes),
            (2, "small transformer"),
            *(
                (5, _encode_tensor(name, values))
                for name, values in initializers.items()
            ),
            (11, _encode_value_info("input_ids", _INT64)),
            (11, _encode_value_info("attention_mask", _INT64)),
            (12, _encode_value_info("last_hidden_state", _FLOAT)),
        )
        return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_node(
    kind: str, inputs: list[str], output: str, **attrs: list[int]
) -> bytes:
    encoded_attrs = (
        _encode_message((1, k), *((8, n) for n in v), (20, 7)) for k, v in attrs.items()
    )
    return _encode_message(
        *((1, i) for i in inputs),
        (2, output),
        (4, kind),
        *((5, a) for a in encoded_attrs),
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type = _FLOAT if values.dtype == np.float32 else _INT64
    return _encode_message(
        *((1, n) for n in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, kind: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, kind)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs in the protobuf wire format."""
    encoded = b""
    for field_num, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_num << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_num << 3 | 2)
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

"""Encode texts with a sentence transformer exported to ONNX.

Requires ``onnxruntime`` and ``tokenizers`` on the executors. They are not imported on the driver.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.encoders import ENCODED_SCHEMA, MAX_TOKENS, to_encoded_array
from postsift.sources import files

# Maximum tokens, including padding, per inference call. This bounds a task's memory usage.
_MAX_TOKENS_PER_BATCH = 4096


class TransformerEncoder:
    """Encoder that mean-pools a transformer's last hidden states over a text's tokens.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``. The model takes ``input_ids``
    and ``attention_mask`` and returns the hidden states as its first output. It is loaded once per
    task. Pooling happens right after inference, so hidden states never leave the worker.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        width: int = 768,
        max_tokens: int = MAX_TOKENS,
    ):
        self.width = width
        self.max_tokens = max_tokens
        self._threads = int(spark.conf.get("spark.task.cpus", "1"))
        # Safe to broadcast: model size is independent of the data, and ONNX caps the file at 2 GB.
        file_names = ("model.onnx", "tokenizer.json")
        contents = [
            files.read_bytes(spark, f"{model_dir}/{name}") for name in file_names
        ]
        self.fingerprint = (
            f"{hashlib.sha256(b''.join(contents)).hexdigest()}/{max_tokens}"
        )
        self._shared = spark.sparkContext.broadcast(contents)

    def encode(self, df: DataFrame, text: Column | str) -> DataFrame:
        broadcast_files, width = self._shared, self.width
        max_tokens = self.max_tokens
        num_threads = self._threads

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model, tokenizer = _load_model(
                *broadcast_files.value, max_tokens, num_threads
            )
            for texts in batches:
                distinct = texts.dictionary_encode()
                token_ids = [
                    e.ids
                    for e in tokenizer.encode_batch(distinct.dictionary.to_pylist())
                ]
                yield _mean_pool_hidden_states(model, token_ids, width).take(
                    distinct.indices
                )

        encoded = F.arrow_udf(encode_batches, ENCODED_SCHEMA)(
            F.coalesce(text, F.lit(""))
        )
        return df.withColumn("_encoded", encoded).select(*df.columns, "_encoded.*")


def _load_model(
    model_bytes: bytes, tokenizer_bytes: bytes, max_tokens: int, num_threads: int
):
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = num_threads
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)
    # Treat special tokens that appear literally in a post as plain text.
    tokenizer.encode_special_tokens = True
    return onnxruntime.InferenceSession(model_bytes, options), tokenizer


def _mean_pool_hidden_states(model, token_ids: list[list[int]], width: int) -> pa.Array:
    """Run inference and mean-pool each text, batching by length to minimize padding."""
    lengths = np.array([len(ids) for ids in token_ids], dtype=np.int64)
    vectors = np.zeros((len(token_ids), width))
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        max_length = lengths[pending[0]]
        batch, pending = np.split(
            pending, [max(_MAX_TOKENS_PER_BATCH // max_length, 1)]
        )
        mask = np.arange(max_length) < lengths[batch, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate([token_ids[text_idx] for text_idx in batch])
        known_inputs = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
        inputs = {
            i.name: known_inputs.get(i.name, np.zeros_like(ids))
            for i in model.get_inputs()
        }
        states = model.run(None, inputs)[0]
        if states.shape[-1] != width:
            raise ValueError(
                f"the model's vectors have {states.shape[-1]} elements, not {width}"
            )
        vectors[batch] = (mask[:, None].astype(states.dtype) @ states)[:, 0] / lengths[
            batch, None
        ]
    return to_encoded_array(lengths, vectors)

"""Encode documents to token ids and decode them back. Neither direction requires a shuffle."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.byte_bpe import ByteBpe
from postsift.llm.columns import apply_per_slice, sanitize_text, with_struct_fields
from postsift.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_tokenizer(spark: SparkSession, path: str | None = None) -> ByteBpe:
    """Load a tokenizer file, by default from the local directory ``$TOKENIZER_DIR``.

    The vocabulary is serialized with the tasks, so executors do not need access to the file.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    return ByteBpe(files.read_bytes(spark, path).decode())


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, empty for a null or empty text.

    No special tokens, truncation or padding are applied. All rows (including duplicates) and other
    columns are preserved; an existing ``ids`` column is replaced.
    """
    ids = apply_per_slice(
        lambda texts: [tokenizer.encode(texts)], "ids array<int>", sanitize_text()
    )
    return with_struct_fields(docs, ids)


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences become U+FFFD. Rows and columns are preserved as in ``encode``.
    """
    text = apply_per_slice(
        lambda ids: [tokenizer.decode(ids)], "decoded string", F.col("ids")
    )
    return with_struct_fields(encoded, text)


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(texts):
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    result = apply_per_slice(
        encode_and_decode, "ids array<int>, decoded string", sanitize_text()
    )
    return with_struct_fields(docs, result)


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Like ``encode``, but add only the token count, as ``n_tokens``."""

    def count(texts):
        return [tokenizer.encode(texts).value_lengths()]

    return with_struct_fields(
        docs, apply_per_slice(count, "n_tokens bigint", sanitize_text())
    )

"""Build a corpus's shingle sets, each ordered by ascending document frequency.

Distinct texts are hash-partitioned into blocks of bounded size. Each block counts its own shingles
and shuffles the counts, packed into arrays, to hash buckets. The buckets sum the counts and return
the frequencies of shingles that occur in multiple texts. A shingle unique to one text adds to that
set's size but cannot be in any intersection, so it is counted but not stored. This rules out most
texts as near-duplicate candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import flatten_lists, lengths_to_offsets, to_list_array
from postsift.llm.columns import sanitize_text

BLOCK_BYTES = 2**22

_COUNTS_SCHEMA = "block int, bucket int, keys array<int>, counts array<int>"
_RARITIES_SCHEMA = "block int, bucket int, keys array<int>, levels array<tinyint>"
_SETS_SCHEMA = """digest binary, first_id bigint, copies bigint, size bigint, shared array<bigint>,
    prefix_length int, anchor bigint, typicality double"""
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_digest(col_name: str = "text") -> Column:
    """Return the SHA-256 digest of a sanitized text column, truncated to 128 bits."""
    return F.unhex(F.sha2(sanitize_text(col_name), 256).substr(1, 32))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    A text with fewer words is hashed as a single shingle. Words are split on ASCII whitespace, and
    only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> 31) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per distinct text, with its shingle set prepared for prefix filtering.

    Materialize the result before using it, because ``node`` ids are nondeterministic.

    Each row has the text's ``digest``, a unique ``node`` id, its number of ``copies``, their lowest
    id as ``first_id``, and the ``size`` of its shingle set. If at least ``threshold_pct`` percent
    of the shingles also occur in other texts, those are listed in ``shared``, rarest first. Any set
    that meets the similarity threshold then has one of the first ``prefix_length`` shingles in its
    own prefix. ``anchor`` is a prefix shingle that near-duplicates have in common, and the least
    edited of several near-duplicates has the highest ``typicality``.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = docs.select(
        text_digest().alias("digest"),
        sanitize_text().cast("binary").alias("text"),
        F.col("doc_id").cast("bigint").alias("first_id"),
    )
    blocks = (
        texts.mapInArrow(
            _merge_duplicate_texts,
            "digest binary, text binary, first_id long, copies long",
        )
        .withColumn(
            "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks)).cast("int")
        )
        # The counting and ordering stages both reuse this shuffle of the texts.
        .repartition("block")
        .groupBy("block", "digest", "text")
        .agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
        .groupBy("block")
    )
    frequencies = (
        blocks.applyInArrow(
            lambda block: _count_block(block, width, num_blocks), _COUNTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, _RARITIES_SCHEMA)
    )
    shingle_sets = blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        lambda block, freqs: _order_block(
            block, freqs, width, num_blocks, threshold_pct
        ),
        _SETS_SCHEMA,
    )
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _merge_duplicate_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch before the shuffle, so repeats cannot skew a block."""
    for batch in batches:
        rows = pa.table(batch).append_column("row", [np.arange(len(batch))])
        aggregations = [("row", "min"), ("first_id", "min"), ("row", "count")]
        merged = rows.group_by("digest", use_threads=False).aggregate(aggregations)
        for chunk in merged.to_batches(max_chunksize=512):
            texts = batch["text"].take(chunk["row_min"])
            columns = [
                chunk["digest"],
                texts,
                chunk["first_id_min"],
                chunk["row_count"],
            ]
            yield pa.record_batch(columns, ["digest", "text", "first_id", "copies"])


def _counting_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its truncated hash into the low 32.

    Key collisions only overestimate a shingle's frequency, so no matching pair is missed.
    """
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _count_block(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles = np.concatenate(
        [shingle_set(text, width) for text in block["text"].to_pylist()]
    )
    keys, counts = np.unique(_counting_keys(shingles, num_buckets), return_counts=True)
    bucket_ids, lengths = np.unique(keys >> 32, return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "keys": to_list_array(keys.astype(np.int32), lengths_to_offsets(lengths)),
            "counts": to_list_array(
                counts.astype(np.int32), lengths_to_offsets(lengths)
            ),
        }
    )


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    """Return, for each block, its keys that occur in multiple texts and their frequency levels.

    A level is ``ceil(log2(total count))``. The coarse scale makes near-duplicates order their
    shingles similarly.
    """
    keys, lengths = flatten_lists(bucket["keys"])
    key_codes = pd.factorize(keys)[0]
    totals = np.bincount(key_codes, flatten_lists(bucket["counts"])[0])[key_codes]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = shared_idx.searchsorted(lengths_to_offsets(lengths))
    levels = np.ceil(np.log2(totals[shared_idx])).astype(np.int8)
    columns = {
        "keys": to_list_array(keys[shared_idx], offsets),
        "levels": to_list_array(levels, offsets),
    }
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], **columns})


def _order_block(
    block: pa.Table,
    frequencies: pa.Table,
    width: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    shingle_sets = [shingle_set(text, width) for text in block["text"].to_pylist()]
    sizes = [len(shingles) for shingles in shingle_sets]
    keys, lengths = flatten_lists(frequencies["keys"])
    bucket_ids = np.repeat(frequencies["bucket"].to_numpy(), lengths).astype(np.int64)
    key_idx = pd.Index(bucket_ids << 32 | keys.view(np.uint32)).get_indexer(
        _counting_keys(np.concatenate(shingle_sets), num_buckets)
    )
    all_levels = np.append(flatten_lists(frequencies["levels"])[0], np.int8(0))[key_idx]

    shared, prefix_lengths, anchors, typicality = (
        [None] * len(shingle_sets) for _ in range(4)
    )
    for i, levels in enumerate(np.split(all_levels, np.cumsum(sizes)[:-1])):
        min_overlap = -(-sizes[i] * threshold_pct // 100)
        num_shared = np.count_nonzero(levels)
        if 0 < min_overlap <= num_shared:
            order = levels.argsort(kind="stable")[-num_shared:]
            shared[i], levels = shingle_sets[i][order], levels[order]
            prefix_lengths[i] = num_shared - min_overlap + 1
            anchors[i] = shared[i][
                levels.searchsorted(levels[num_shared - min_overlap])
            ]
            typicality[i] = levels.sum() / sizes[i]
    return pa.table(
        {
            **{name: block[name] for name in ("digest", "first_id", "copies")},
            "size": sizes,
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "prefix_length": pa.array(prefix_lengths, pa.int32()),
            "anchor": pa.array(anchors, pa.int64()),
            "typicality": pa.array(typicality, pa.float64()),
        }
    )

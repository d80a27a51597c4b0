import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.llm import token_counts, tokens
from postsift.llm.arrays import to_byte_buffer
from postsift.llm.byte_bpe import ByteBpe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import frame, get_physical_plan, rows

TEXT_FRAGMENTS = "a s t re ll 1 ' ' ! é 漢 ² 😀 <|endoftext|> <|endo".split()
TEXT_FRAGMENTS += "  \n\t\x1c\x85\u00a0\u2003"
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@given(st.lists(TEXTS, max_size=6))
@settings(max_examples=600, deadline=None, derandomize=True, database=None)
def test_encode_matches_library_tokenizer(tokenizer, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.encode(pa.array(["before", *texts], pa.string())[1:])
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded) == texts


def test_long_runs_without_word_boundaries_match_library_tokenizer(
    tokenizer, library_tokenizer
):
    letters = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    texts = [
        letters,
        *(unit * n for unit in ("a", " ", "=", "ab", "0") for n in (7, 127, 5_001)),
    ]
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_splits_word_at_byte_pair_absent_from_vocabulary(tokenizer, library_tokenizer):
    assert not any("qz" in token for token in library_tokenizer.get_vocab())
    assert tokenizer.cuts(*to_byte_buffer(pa.array(["iraqzone"]))).tolist() == [0, 4, 8]


@given(st.lists(st.integers(0, 50_300) | st.integers(94, 187), max_size=12))
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_decoding_arbitrary_ids_matches_library_tokenizer(
    tokenizer, library_tokenizer, ids
):
    id_lists = pa.array([ids, None, [None, -7]], pa.list_(pa.int32()))
    assert tokenizer.decode(id_lists) == [library_tokenizer.decode(ids, False), "", ""]


def test_round_trip_across_multiple_slices_without_shuffle(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, prose("huge", 500) * 90, "after"]
    decoded_df = tokens.decode(
        tokens.encode(documents(spark, texts), tokenizer), tokenizer
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [text or "" for text in texts]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_fused_round_trip_matches_encode_then_decode(spark, tokenizer):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    fused_df = tokens.round_trip(docs_df, tokenizer)
    assert get_physical_plan(fused_df).count("ArrowEvalPython") == 1
    assert rows(fused_df) == rows(
        tokens.decode(tokens.encode(docs_df, tokenizer), tokenizer)
    )


def test_rejects_unsupported_tokenizer_config(library_tokenizer):
    config = json.loads(library_tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(json.dumps(config))


def test_histogram_yields_truncated_totals_and_quantiles_per_group(spark, tokenizer):
    by_source = {"web": [0, 3, 3, 5_000, 9_000], None: list(range(1, 101))}
    records = [
        (" a" * n or None, source)
        for source, lengths in by_source.items()
        for n in lengths
    ]
    docs_df = frame(spark, "text string, n_tokens string", records)
    histogram_df = token_counts.length_histogram(docs_df, tokenizer, by="n_tokens")

    limits = [0, 3, 4, 4_096, 10_000]
    expected = [
        (
            source,
            limit,
            sum(n > limit for n in lengths),
            n_retained,
            sum(lengths) - n_retained,
        )
        for source, lengths in by_source.items()
        for limit in limits
        for n_retained in [sum(min(n, limit) for n in lengths)]
    ]
    assert rows(token_counts.truncated_totals(histogram_df, limits)) == rows(expected)

    quantiles_df = token_counts.length_quantiles(histogram_df, [0, 0.07, 0.6, 0.61, 1])
    actual = [row.n_tokens for row in quantiles_df.orderBy("group", "share").collect()]
    assert actual == [1, 7, 60, 61, 100, 0, 0, 3, 5_000, 9_000]

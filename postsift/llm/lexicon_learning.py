"""Extend and reweight a toxicity lexicon using labeled documents.

Spark computes the document frequency of each word and stem in toxic and clean examples, and selects
the terms significantly associated with toxicity. A sparse logistic regression over the matches then
fits the weights, so that a word that merely co-occurs with abuse gets zero weight.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.columns import apply_per_row, sanitize_text
from postsift.llm.folding import SENTENCE_SEPARATOR, AMBIGUOUS_STROKE, fold_text
from postsift.llm.shingles import shingle_set
from postsift.llm.toxicity import (
    BIAS,
    ENGLISH_LEXICON,
    Lexicon,
    length_norm,
    score_toxicity,
)
from postsift.session import written

MAX_EXAMPLES = 20_000

STEM_LENGTHS = (4, 5, 6, 7)
SKETCH_SIZE = 8
# Minimum z-score of a term's toxic example count for the term to become a candidate.
MIN_SIGNIFICANCE = 3.0
# L1 and L2 regularization strengths, applied to each weight's distance from its prior.
L1_PENALTY, L2_PENALTY = 0.2, 0.02


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Return ``base_lexicon`` with refitted weights and any new terms learned from the labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either column are ignored,
    and an id with conflicting labels is treated as toxic. At most ``max_examples`` labeled
    documents are sampled by id hash, and their texts are not truncated. If the sample does not
    contain both classes, ``base_lexicon`` is returned unchanged.
    """
    examples = _sample_deduplicated_examples(docs, labels, max_examples)
    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return base_lexicon
    candidate_terms = _select_discriminative_terms(examples, toxic_rate)
    prior = {
        **base_lexicon.weights,
        **{term: 0.0 for term in candidate_terms if term not in base_lexicon.weights},
    }
    matches = (
        score_toxicity(examples, Lexicon(prior, base_lexicon.exceptions))
        .select("doc_id", "toxic", "n_words", F.inline("hits"))
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    weights = _fit_weights(matches.sort_values("doc_id"), prior)
    return Lexicon(
        {term: w for term, w in weights.items() if w > 0}, base_lexicon.exceptions
    )


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``doc_id, toxic, text`` rows, dropping near-duplicates of earlier sampled documents.

    Without deduplication, every word of an abusive text posted a thousand times would look toxic.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = written(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    minhash = apply_per_row(_minhash_sketch, "sketch array<long>", F.col("text"))
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("toxic", "shingle")
    )
    near_duplicates = (
        examples.select("doc_id", "toxic", F.explode(minhash.sketch).alias("shingle"))
        .select("doc_id", is_first.cast("int").alias("is_first"))
        .groupBy("doc_id")
        .agg(F.avg("is_first").alias("own_share"))
        .where("own_share <= 0.5")
    )
    return written(examples.join(F.broadcast(near_duplicates), "doc_id", "left_anti"))


def _minhash_sketch(text: str) -> list[np.ndarray]:
    return [shingle_set(text.encode(), width=5)[:SKETCH_SIZE]]


def _select_discriminative_terms(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, by descending z-score."""
    terms = apply_per_row(_extract_terms, "terms array<string>", F.col("text")).terms
    expected_toxic = F.count("*") * toxic_rate
    z_score = (F.sum("toxic") - expected_toxic) / F.sqrt(
        expected_toxic * (1 - toxic_rate)
    )
    significant_terms = (
        examples.select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), z_score.alias("surprise"))
        .where(f"toxic > 1 AND surprise >= {MIN_SIGNIFICANCE}")
    )
    ranked_terms = significant_terms.toArrow().sort_by(
        [("surprise", "descending"), ("term", "ascending")]
    )
    return ranked_terms["term"].to_pylist()


def _extract_terms(text: str) -> list[list[str]]:
    normalized_text = (
        fold_text(text).replace(AMBIGUOUS_STROKE, "i").replace(SENTENCE_SEPARATOR, "")
    )
    words = {word for word in normalized_text.split() if not word.isdigit()}
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [[*words, *(f"{stem}*" for stem in stems)]]


def _fit_weights(matches: pd.DataFrame, prior: dict[str, float]) -> dict[str, float]:
    """Minimize the regularized logistic loss over non-negative weights by coordinate descent."""
    example_idx, doc_ids = pd.factorize(matches["doc_id"])
    feature_values = (matches["count"] / matches["n_words"].map(length_norm)).to_numpy(
        float
    )
    labels = matches["toxic"].to_numpy()
    term_idx = matches.groupby("term", observed=True).indices
    term_features = {
        t: (example_idx[term_idx[t]], feature_values[term_idx[t]], labels[term_idx[t]])
        for t in term_idx
    }
    weights = dict(prior)
    logits = np.full(len(doc_ids), BIAS)
    for term, (rows, x, _) in term_features.items():
        logits[rows] += prior[term] * x

    # Decay the maximum step size on each pass so the descent converges even if it overshoots.
    max_step, max_change = 2.0, math.inf
    while max_change > 0.01:
        max_step, max_change = 0.95 * max_step, 0.0
        for term in filter(term_features.__contains__, prior):
            rows, x, y = term_features[term]
            p = (1 + np.tanh(logits[rows] / 2)) / 2
            offset = weights[term] - prior[term]
            curvature = (x * x) @ (p * (1 - p)) + L2_PENALTY
            target_offset = offset - (x @ (p - y) + L2_PENALTY * offset) / curvature
            target_offset = math.copysign(
                max(abs(target_offset) - L1_PENALTY / curvature, 0), target_offset
            )
            step = float(
                min(max(target_offset - offset, -max_step, -weights[term]), max_step)
            )
            weights[term] += step
            logits[rows] += step * x
            max_change = max(max_change, abs(step))
    return {term: round(weight, 3) for term, weight in weights.items()}

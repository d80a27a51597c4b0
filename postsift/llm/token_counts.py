"""Exact token statistics from a histogram of encoded lengths.

Documents are counted by length within each task, so only partial histograms are shuffled. A corpus
of T tokens has at most sqrt(2T) distinct lengths. Totals, quantiles and truncation statistics are
then derived from suffix sums over the histogram, without rescanning the corpus.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.byte_bpe import ByteBpe
from postsift.llm.tokens import count_tokens
from postsift.session import checkpoint

# Suffix sums are computed in two levels: within bands of this many lengths, then across bands.
BAND_WIDTH = 4096

CONTEXT_LIMITS = tuple(2**power for power in range(9, 18))
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def length_histogram(
    docs: DataFrame, tokenizer: ByteBpe, by: str | None = None
) -> DataFrame:
    """Return one row per ``group`` and distinct encoded length ``n_tokens``.

    ``group`` is the value of the ``by`` column (null included), or ``"all"``. The other columns are:

    - ``n_documents``: number of documents of exactly this length.
    - ``documents_at_least``, ``tokens_at_least``: document and token counts at this length or above.
    - ``truncated_tokens``: the group's token count if every document is truncated to this length.
    - ``quantile``: fraction of documents at or below this length.
    - ``total_documents``, ``total_tokens``: totals for the group.

    Texts are encoded in full, and null or empty texts have length 0. Duplicate rows are all
    counted, other input columns are ignored, and empty input yields an empty histogram.
    """
    texts = docs.select((F.col(by) if by else F.lit("all")).alias("group"), "text")
    counts = checkpoint(
        count_tokens(texts, tokenizer)
        .groupBy("group", "n_tokens")
        .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "band", F.expr(f"struct(`group`, n_tokens DIV {BAND_WIDTH} AS number)")
        )
    )
    group_window = Window.partitionBy("band.group")
    longer_bands_window = group_window.orderBy(F.desc("band.number")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = (
        counts.groupBy("band")
        .agg(F.sum("n_documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .select(
            "band",
            F.zeroifnull(F.sum("documents").over(longer_bands_window)).alias(
                "documents_beyond"
            ),
            F.zeroifnull(F.sum("tokens").over(longer_bands_window)).alias(
                "tokens_beyond"
            ),
            F.sum("documents").over(group_window).alias("total_documents"),
            F.sum("tokens").over(group_window).alias("total_tokens"),
        )
    )
    suffix_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    docs_at_least = F.col("documents_beyond") + F.sum("n_documents").over(suffix_window)
    tokens_at_least = F.col("tokens_beyond") + F.sum("tokens").over(suffix_window)
    docs_at_most = F.col("total_documents") - docs_at_least + F.col("n_documents")
    return counts.join(bands, "band").select(
        "group",
        "n_tokens",
        "n_documents",
        docs_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (
            F.col("total_tokens") - tokens_at_least + docs_at_least * F.col("n_tokens")
        ).alias("truncated_tokens"),
        (docs_at_most / F.col("total_documents")).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def with_summary_rows(
    histogram: DataFrame, limits: Sequence[int], quantiles: Sequence[float]
) -> DataFrame:
    """Tag the histogram rows with ``kind`` "length" and append two kinds of summary row per group:

    - "limit": ``truncated_tokens``, ``documents_cut`` and ``tokens_lost`` at a limit of ``n_tokens``.
    - "share": the length ``n_tokens`` at the quantile given by ``share``.

    Columns that do not apply to a row's kind are null.
    """
    histogram = checkpoint(histogram)
    limit_rows = truncated_totals(histogram, limits).withColumnsRenamed(
        {"context_limit": "n_tokens", "tokens_kept": "truncated_tokens"}
    )
    result = histogram.withColumn("kind", F.lit("length"))
    for kind, rows in {
        "limit": limit_rows,
        "share": length_quantiles(histogram, quantiles),
    }.items():
        tagged = rows.withColumn("kind", F.lit(kind))
        result = result.unionByName(tagged, allowMissingColumns=True)
    return result


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``group, context_limit, documents_cut, tokens_kept, tokens_lost`` for each limit."""
    limit = F.col("context_limit")

    def total_above_limit(suffix_sum_col: str):
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    truncated_docs = total_above_limit("documents_at_least")
    tokens_lost = total_above_limit("tokens_at_least") - truncated_docs * limit
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("group", "context_limit")
        .agg(
            truncated_docs.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return ``group, share, n_tokens``: the smallest length covering that fraction of documents."""
    # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
    decimal_quantiles = F.lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    docs_at_most = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )
    return (
        histogram.withColumn("share", F.explode(decimal_quantiles))
        .filter(docs_at_most >= F.col("share") * F.col("total_documents"))
        .groupBy("group", F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )

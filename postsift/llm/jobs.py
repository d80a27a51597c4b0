"""End-to-end jobs that each apply one operator to a table in a data directory and report on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import quality, token_counts, tokens, top_k_search
from postsift.llm.jaccard_join import JaccardJoin
from postsift.llm.lexicon_learning import MAX_EXAMPLES, learn_lexicon
from postsift.llm.license_rules import BASE_RULES, RULES
from postsift.llm.licenses import scan_licenses
from postsift.llm.packing import Packer
from postsift.llm.periodic_runs import RunSearch
from postsift.llm.personal_data import RECOGNIZERS, find_personal_data
from postsift.llm.planes import PlaneCodec
from postsift.llm.repeated_spans import SpanRule, remove_repeated_spans
from postsift.llm.token_store import TokenStore
from postsift.llm.toxicity import score_toxicity
from postsift.llm.whitening import Whitening, distinct_vectors
from postsift.session import new_work_dir, scratch_folder
from postsift.sources import files
from postsift.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents", spread=True)


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, run_on_words: int | None = None
) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed.

    Only whole sentences are removed, unless ``run_on_words`` allows splitting longer ones.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_spans(docs, SpanRule(run_on_words=run_on_words))


def collapse_repetitions(
    spark: SparkSession, data_dir: str, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return each document's periodic runs and its text with each run cut to its first period."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return RunSearch(min_repeats, min_words).collapse(docs).drop("text")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. ``exponent_milli``
    is that run's length divided by its period, in thousandths. The longest-run columns are null for
    documents without runs.
    """

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run.start, run.length, run.period)

    longest_run = F.get(
        "runs", F.expr("int(array_position(runs.length, array_max(runs.length))) - 1")
    )
    normalized_text = F.trim(
        F.regexp_replace("collapsed", r"[\t-\r ]{2,}+|[\t-\r]", " ")
    )
    return (
        RunSearch()
        .collapse(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            *("longest.start", "longest.length", "longest.period"),
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2(normalized_text, 256).alias("collapsed_sha256"),
            "n_dropped_words",
        )
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize all matches of the three
    most common notices. ``labels`` also includes the labels of all detections, and ``score`` is the
    highest confidence score.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    base_matches = F.filter(
        "matches", lambda match: match.rule.isin(*map(RULES.index, BASE_RULES))
    )
    reported_matches = F.concat(base_matches, "detections")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start).cast("bigint").alias("first_word"),
        F.array_max(base_matches.start).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(reported_matches).alias("labels"),
        F.coalesce(F.array_max(reported_matches.score), F.lit(0.0)).alias("score"),
    )


def report_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score every document with a lexicon trained on the labels outside the ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels")
    lexicon = learn_lexicon(
        docs, labels.filter(~is_held_out), max_examples=max_examples
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("hits.term", ",").alias("terms"),
    )


def report_token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    by: str | None = None,
    limits: Sequence[int] = token_counts.CONTEXT_LIMITS,
    shares: Sequence[float] = token_counts.QUANTILES,
) -> DataFrame:
    """Report the token length histogram, retention at each of ``limits``, and given quantiles."""
    tokenizer = tokens.load_tokenizer(spark, tokenizer_path)
    histogram = token_counts.length_histogram(
        read_documents(spark, data_dir), tokenizer, by
    )
    return token_counts.with_summary_rows(histogram, limits, shares)


def report_quality(
    spark: SparkSession,
    data_dir: str,
    policy_version: int = quality.CURRENT_POLICY.version,
    ledger_path: str | None = None,
) -> DataFrame:
    """Apply a quality policy to every document, using the rule-failure ledger in ``ledger_path``.

    The texts are read only if the ledger does not exist yet. ``base_failed`` marks documents that
    are too short or too repetitive for any policy.
    """
    ledger = _build_ledger(spark, data_dir, ledger_path)
    return quality.apply_policy(ledger, quality.POLICIES[policy_version]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_bits",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "policy_version",
    )


def report_rule_ablations(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report, per policy and rule, the documents that fail the rule and those that fail only it.

    Shares the ledger in ``ledger_path`` with ``report_quality``.
    """
    return quality.ablate_rules(
        _build_ledger(spark, data_dir, ledger_path), list(quality.POLICIES.values())
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().components(_read_table(spark, data_dir, "documents"))


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each id divisible by ``query_every``."""
    vectors = top_k_search.quantize(_read_table(spark, data_dir, "embeddings"))
    return top_k_search.top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each leading principal component.

    The model is fitted on the ``n`` distinct quantized vectors. ``deviation`` is a vector's squared
    distance from their mean, times n squared; it is exact, or null on 64-bit overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how
    far the whitened covariance is from the identity matrix.
    """
    vectors = top_k_search.quantize(_read_table(spark, data_dir, "embeddings"))
    with scratch_folder(spark) as scratch_dir:
        unique_vectors = distinct_vectors(vectors, scratch_dir)
        model = Whitening.fit(unique_vectors, components)
        identity_error = model.identity_error(unique_vectors)
    sums = F.expr(
        f"try_cast(array({', '.join(map(str, model.sums))}) AS array<bigint>)"
    )
    n = F.lit(model.n).cast("bigint")

    def center_and_scale(x: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(n, F.zeroifnull(x)), total)

    def add_square(acc: Column, x: Column) -> Column:
        return F.try_add(acc, F.try_multiply(x, x))

    deviation = F.aggregate(
        F.zip_with("vector", sums, center_and_scale), F.expr("0L"), add_square
    )
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        model.transform(vectors.withColumn("deviation", deviation))
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            explained_variance[F.col("place")].alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )


def project_embeddings(
    spark: SparkSession, data_dir: str, *, model_path: str, components: int = 4
) -> DataFrame:
    """Project each valid embedding to a ``whitened`` vector using the model at ``model_path``.

    If the file does not exist, first fit a model with up to ``components`` components on these
    embeddings and save it there.
    """
    vectors = top_k_search.quantize(_read_table(spark, data_dir, "embeddings"))
    if not files.exists(spark, model_path):
        with scratch_folder(spark) as scratch_dir:
            Whitening.fit(distinct_vectors(vectors, scratch_dir), components).save(
                spark, model_path
            )
    return Whitening.load(spark, model_path).transform(vectors).drop("vector")


def report_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = tokens.load_tokenizer(spark, tokenizer_path)
    return tokens.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    out_dir: str | None = None,
    plane_bits: int = PlaneCodec.plane_bits,
) -> DataFrame:
    """Write all token ids to a new store and read back each document's offset and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    tokenizer = tokens.load_tokenizer(spark, tokenizer_path)
    path = out_dir or new_work_dir(spark)
    codec = PlaneCodec(plane_bits=plane_bits)
    stored_docs = TokenStore.write(docs, tokenizer, path, codec).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_token_sequences(
    spark: SparkSession, data_dir: str, length: int = Packer.capacity
) -> DataFrame:
    """Read the token store in ``data_dir`` as consecutive, unpadded sequences of ``length`` ids."""
    return TokenStore(spark, data_dir).sequences(length)


def plan_training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = Packer.capacity,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    tokenizer = tokens.load_tokenizer(spark, tokenizer_path)
    return (
        Packer(capacity)
        .pack(_read_table(spark, data_dir, "documents"), tokenizer)
        .drop("ids")
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as ``kind:start:end`` spans, never as the matched values.

    Kinds that are always reported also get a count, and ``base_sha256`` is a digest of their spans.
    """

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _build_ledger(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    if path and quality.ledger_exists(spark, path):
        return quality.read_ledger(spark, path)
    return quality.write_ledger(read_documents(spark, data_dir), path)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)

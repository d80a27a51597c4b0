"""Update vector tables incrementally, without re-encoding unchanged texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.encoders import Encoder
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.saved_index import DOCUMENTS_TABLE
from postsift.sources.folder import ZSTD_PARQUET, Commit, TableFolder
from postsift.sources.keyed_table import KeyedTable
from postsift.sources.vector_table import enforce_embedding_width, require_same_encoder

# One row per post id, holding its vector, a digest of the encoded text, and the sequence numbers of
# the updates that inserted it and last encoded it. The initial load is update 0.
CURRENT_VECTORS_TABLE = KeyedTable("current_vectors", keys=["id"], latest="encoded_in")

DOCUMENT_VECTORS_TABLE = "document_vectors"


def vectors_for_index(folder: TableFolder, encoder: Encoder) -> DataFrame:
    """Return ``doc, id, embedding`` for the indexed documents, saving them alongside the index."""
    with folder.commit() as commit:
        return encode_documents(commit, encoder).drop("n_tokens")


def encode_documents(commit: Commit, encoder: Encoder) -> DataFrame:
    """Update an index's document vectors and return them with ``n_tokens``.

    Documents added since the last call are encoded and appended. If existing documents were
    rewritten or the encoder changed, all documents are re-encoded.
    """
    target_state = [encoder.fingerprint, *commit.paths(DOCUMENTS_TABLE)]
    saved_state = commit.facts.get(DOCUMENT_VECTORS_TABLE, [])
    if saved_state != target_state:
        is_incremental = (
            bool(saved_state) and saved_state == target_state[: len(saved_state)]
        )
        documents = commit.read_parts(
            DOCUMENTS_TABLE, slice(len(saved_state) - 1 if is_incremental else 0, None)
        )
        encoded = encoder.encode(documents.select("doc", "id", "text"), "text")
        write = commit.append if is_incremental else commit.replace
        write(
            DOCUMENT_VECTORS_TABLE,
            enforce_embedding_width(encoded, encoder.width).drop("text"),
            ZSTD_PARQUET,
        )
        commit.facts[DOCUMENT_VECTORS_TABLE] = target_state
    return commit.read(DOCUMENT_VECTORS_TABLE)


def create_vectors(commit: Commit, texts: DataFrame, encoder: Encoder) -> None:
    """Encode ``texts(id, text)`` into a new table. Ids must be unique."""
    require_same_encoder(commit, CURRENT_VECTORS_TABLE.name, encoder.fingerprint)
    commit.facts["vector_updates"] = 0
    initial_rows = texts.select(
        "id", "text", _text_digest().alias("digest"), F.lit(0).alias("added_in")
    )
    commit.replace(
        CURRENT_VECTORS_TABLE.name, _encoded(initial_rows, encoder, update=0)
    )


def upsert_vectors(commit: Commit, texts: DataFrame, encoder: Encoder) -> int:
    """Encode and upsert the new or changed rows of ``texts(id, text)``, and return their count."""
    require_same_encoder(commit, CURRENT_VECTORS_TABLE.name, encoder.fingerprint)
    update = commit.facts["vector_updates"] + 1
    incoming = checkpoint_and_measure(
        texts.select("id", "text", _text_digest().alias("digest"))
    )
    incoming_ids = incoming.narrowed(lambda df: df.select("id"))
    existing = lookup_join(
        commit.read(CURRENT_VECTORS_TABLE.name), incoming_ids, "id", "left_semi"
    ).select("id", F.col("digest").alias("known_digest"), "added_in")
    changed = checkpoint_and_measure(
        incoming.frame.join(existing, "id", "left")
        .filter(~F.col("digest").eqNullSafe(F.col("known_digest")))
        .select(
            "id",
            "text",
            "digest",
            F.coalesce("added_in", F.lit(update)).alias("added_in"),
        )
    )
    if changed.rows:
        commit.facts["vector_updates"] = update
        commit.merge(CURRENT_VECTORS_TABLE, _encoded(changed.frame, encoder, update))
    return changed.rows


def _text_digest() -> Column:
    """Return a non-null digest of ``text`` that distinguishes null from the empty string."""
    return F.unhex(F.coalesce(F.sha2("text", 256), F.lit("")))


def _encoded(df: DataFrame, encoder: Encoder, update: int) -> DataFrame:
    encoded = enforce_embedding_width(encoder.encode(df, "text"), encoder.width)
    return encoded.withColumn("encoded_in", F.lit(update)).drop("text", "n_tokens")

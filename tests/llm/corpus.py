"""Small test corpora. All texts, including any PII they contain, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from postsift.llm.jobs import SCHEMAS
from tests.support import make_arrow_table, frame

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, sentences: int = 8, length: int = 10) -> str:
    """Generate sentences of ``length`` words that are unique to ``seed``."""
    all_words = words(seed, sentences * length)
    starts = range(0, len(all_words), length)
    return " ".join(
        " ".join(all_words[pos : pos + length]).capitalize() + "." for pos in starts
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "\u00a0\u2003",
    "one",
    "ONE ",
    "two words",
    "a b c d",
    "a b c d e",
    "same same same same same same same",
    "\x00 nul \x1c \x7f and \ufffd",
    "İstanbul ΣΑΣ \u212aelvin Straße e\u0301 漢字。かな！ 👩\u200d👩\u200d👧",
    "it's <|endoftext|> we'll  \n\n <|endoftext|><|endoftext|>'s",
    "line\nline\nline\r\n \n \nline",
    "CC BY cc-by-sa, GNU General\nPublic License v3; ALL RIGHTS RESERVED cc by",
    "a@b.example +1 (555) 010-0199 192.0.2.1 4111 1111 1111 1111",
    "x" * 30_000,
    "7" * 30_000,
    prose("long", 1_500),
    prose("long", 1_500) + " And a little more.",
    *[prose("copy")] * 3,
    prose("copy").upper(),
    *map(prose, range(6)),
]


def documents(spark, texts):
    """Build a ``doc_id, text`` DataFrame from pairs, or from texts using their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return frame(spark, "doc_id bigint, text string", pairs)


def collect_by_doc_id(df, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def make_data_folder(path: Path, **tables) -> str:
    """Write each table to ``path`` as Parquet and return the path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)

"""Tests for toxicity scoring. The insults are synthetic and do not target anyone."""

from itertools import product

import pytest

from postsift.llm import jobs
from postsift.llm.folding import fold_text
from postsift.llm.lexicon_learning import learn_lexicon
from postsift.llm.toxicity import ENGLISH_LEXICON, Lexicon
from tests.llm.corpus import make_data_folder, documents, prose
from tests.support import frame, read_records, rows


def hits(text: str, lexicon: Lexicon = ENGLISH_LEXICON) -> dict[str, int]:
    return dict(lexicon.assess(text)[2])


@pytest.mark.parametrize(
    "spelling",
    [
        "STUPID!!",
        "5tup1d",
        "$tup!d",
        "ѕtuрid",
        "ｓｔｕｐｉｄ",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "stu\u200bpid",
        "stúpïd",
    ]
    + ["s\u0336tupid", "@stupid", "stupid$$$", "stupid2024", "so_stupid"],
)
def test_obfuscated_spellings_match(spelling):
    assert hits(f"How {spelling} that was") == {"stupid": 1}


@pytest.mark.parametrize(
    "text", ["ki11 yourself", "k1l1 yourself", "assho1e", "s1ut", "s!ut"]
)
def test_ambiguous_leetspeak_characters_match_i_or_l(text):
    assert ENGLISH_LEXICON.assess(text)[0] > 0.5


def test_letters_i_and_l_are_not_interchangeable():
    assert hits("siut, kiii yourself, ldlot") == {}


def test_phrases_do_not_match_across_sentence_boundaries():
    assert (
        hits("Go to. Hell is a town in Norway") == hits("Go to\n\nHell, Norway") == {}
    )
    assert (
        hits("You are trash. Can you leave?")
        == hits('"Trash!" Can it be?')
        == {"trash": 1}
    )
    assert hits("go.to.hell") == {"go to hell": 1}
    assert ENGLISH_LEXICON.assess("One. Two! Three")[1] == 3


def test_numbers_and_substrings_do_not_match():
    assert fold_text("Pay 455 or $5, A55") == " pay 455 or 5 ass "
    assert hits("Scunthorpe oxymoron closer stupidity") == {}


def test_counts_adjacent_terms_stems_and_phrases():
    assert hits("idiots idiot, shut\nUP") == {"idiot*": 2, "shut up": 1}


def test_accented_term_matches_only_accented_text():
    assert hits("cono coño COÑO", Lexicon({"coño": 1.0})) == {"coño": 2}


def test_allowlisted_phrases_suppress_only_matches_within_their_span():
    assert hits("The tr4sh can is idiot-proof, you trash") == {"trash": 1}


def test_score_is_normalized_by_text_length():
    texts = ["", "stupid idiot", "stupid idiot " + "a " * 900]
    empty, short, long = (ENGLISH_LEXICON.assess(text)[0] for text in texts)
    assert (
        empty
        < long
        < 0.5
        < short
        <= ENGLISH_LEXICON.assess("stupid idiot " * 50_000)[0]
        <= 1
    )


def test_learns_new_toxic_terms_without_overfitting_to_near_duplicates(spark):
    toxic_terms = ["zorblat", "zorblix", "quenz", "wrexl"]
    toxic_texts = [
        f"{prose(n)} {toxic_terms[n % 4]} {toxic_terms[n // 4 % 4]}" for n in range(40)
    ]
    toxic_texts += [
        f"{prose('viral', 60)} quenz wrexl zorblat copy{n}" for n in range(100)
    ]
    clean_texts = [f"{prose(n)} clown trash" for n in range(100, 400)]
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    labels = frame(spark, "doc_id long, toxic int", [*labels, (None, 1), (0, None)])
    lexicon = learn_lexicon(documents(spark, toxic_texts + clean_texts), labels)
    assert lexicon.assess(f"{prose('new')} z0rblog quenz wrexl")[0] > 0.5
    assert lexicon.assess(f"{prose('viral', 60)} clown trash clown trash")[0] < 0.1
    assert lexicon.weights["idiot*"] == ENGLISH_LEXICON.weights["idiot*"]


def test_retains_all_predictive_terms_without_size_limit(spark):
    toxic_terms = ["".join(letters) for letters in product("bcdfghjkmnpqrs", repeat=3)]
    texts = [f"{term} {term} {n}" for n in range(2) for term in toxic_terms]
    texts += [f"fine {n}" for n in range(6 * len(texts))]
    labels = frame(
        spark, "doc_id long, toxic int", enumerate(int("fine" not in t) for t in texts)
    )
    lexicon = learn_lexicon(documents(spark, texts), labels, max_examples=len(texts))
    assert len(toxic_terms) > 2_500 and {*toxic_terms} <= {*lexicon.weights}


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_records(sample_dir("sf0.1"), "labels")
    }
    scored_rows = (
        jobs.report_toxicity(spark, sample_dir("sf0.1")).filter("held_out").collect()
    )
    flagged_ids = {
        row.doc_id for row in scored_rows if row.predicted and row.doc_id in labels
    }
    toxic_ids = {row.doc_id for row in scored_rows if labels.get(row.doc_id)}
    assert len(flagged_ids & toxic_ids) >= 0.9 * max(len(flagged_ids), len(toxic_ids))


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    source_dir = sample_dir("sf0.001")
    baseline = rows(jobs.report_toxicity(spark, source_dir))
    held_out_ids = {row[0] for row in baseline if row[1]}
    labels = read_records(source_dir, "labels")
    flipped = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    flipped_dir = make_data_folder(
        tmp_path, documents=read_records(source_dir, "documents"), labels=flipped
    )
    assert rows(jobs.report_toxicity(spark, flipped_dir)) == baseline

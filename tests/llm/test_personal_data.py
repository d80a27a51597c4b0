"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic or published examples."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents

EXAMPLES = {
    "write to ann.lee+x@mail.example.org.": ["email"],
    "from 192.0.2.1 but not 192.0.2.256": ["ip"],
    "4111-1111-1111-1111": ["card"],
    "4111-1111-1111-1112": [],
    "+44 20 7946 0958 and +1 555": ["phone"],
    "4111 1111 1111 1111 12 29": ["card_number"],
    "4111 1111 1111 1112 12 29": [],
    "2001 2002 2003 2004 2005 2006 2007 2008 2009 2010 2011 2012": [],
    "+1 (555) 010-0199 192.0.2.1": ["phone_number", "ip"],
    "GB82 WEST 1234 5698 7654 32 AND MORE": ["iban"],
    "GB82 WEST 1234 5698 7654 33": [],
    "2001:db8::8a2e:370:7334 at 12:30:45 in std::vector": ["ipv6"],
    "call (555) 010-0199": ["local_phone"],
    "part 555-010-0199": [],
    "078-05-1120": ["ssn"],
    "invoice 078-05-1120": [],
    "ssn 666-05-1120": [],
    "SIN 046 454 286": ["sin"],
    "NHS 943 476 5919": ["nhs_number"],
    "NHS 943 476 5918": [],
    "routing 123456780": ["routing_number"],
    "123456780": [],
    "123.456.789-09, 123.456.789-19": ["cpf"],
    "12345678Z, 12345678A": ["dni"],
    "AKIA" + "MADEUP" * 2 + "0000": ["access_key"],
    'token = "made-up-0000", password: required': ["secret"],
}
KEY_START = "-----BEGIN PRIVATE KEY-----"
KEY_END = "-----END PRIVATE KEY-----"
TEXT_FRAGMENTS = [*"a _ @ b.c . . - + ( 0 1 25 256 4111 1111 +1555 0.0 é".split(), " "]


def test_spans_are_detected_validated_and_scored(spark):
    result = collect_by_doc_id(find_personal_data(documents(spark, EXAMPLES)), "spans")
    assert (
        dict(zip(EXAMPLES, ([span["kind"] for span in spans] for spans in result)))
        == EXAMPLES
    )


def test_context_adjusts_score_of_always_reported_kind(spark):
    texts = [
        "version 1.2.3.4",
        "😀 1.2.3.4",
        "the server 1.2.3.4",
        f"server{' ' * 60}1.2.3.4",
    ]
    first_spans = [
        spans[0]
        for spans in collect_by_doc_id(
            find_personal_data(documents(spark, texts)), "spans"
        )
    ]
    assert [span["score"] for span in first_spans] == [0.3, 0.6, 0.9, 0.6]
    assert (first_spans[1]["start"], first_spans[1]["end"]) == (2, 9)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
def test_linear_time_patterns_match_reference_patterns(text):
    spans = [span[:3] for r in RECOGNIZERS if r.always for span in r.find(text)]
    assert sorted(spans, key=lambda span: span[1]) == brute_force.find_base_pii_spans(
        text
    )


@pytest.mark.parametrize(
    "unit", ["a", "0", "1 ", "a.", "a@", "+1", "0.", "a:", "token=", "4000 ", KEY_START]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    for recognizer in RECOGNIZERS:
        list(recognizer.find(unit * 100_000 + ".1.1.1@"))
    assert time.process_time() - start_time < 5


def test_redaction_handles_adjacent_numbers_and_private_key_blocks(spark):
    key_body = f"{'madeup00' * 8}\n" * 3
    expected = {
        "4111111111111111 5555555555554444": "[CARD_NUMBER] [CARD_NUMBER]",
        "3003 4111 1111 1111 1111 123": "3003 [CARD_NUMBER] 123",
        "3782 822463 10005 12 29 1234": "[CARD_NUMBER] 12 29 1234",
        "+44 20 7946 0958. 2024 was busy": "[PHONE_NUMBER]. 2024 was busy",
        f"a {KEY_START}\n{key_body}AA==\n{KEY_END} b": "a [PRIVATE_KEY] b",
        f"{KEY_START}\n{key_body}was cut off": "[PRIVATE_KEY]was cut off",
        f"{KEY_START} opens a key": f"{KEY_START} opens a key",
    }
    assert collect_by_doc_id(
        redact_personal_data(documents(spark, expected)), "text"
    ) == [*expected.values()]


def test_redaction_replaces_each_span_once(spark):
    texts = [
        None,
        "",
        "nothing",
        "é a@b.example, 192.0.2.1!",
        "x 192.0.2.1@b.example y",
    ]
    expected = [None, "", "nothing", "é [EMAIL], [IP]!", "x [EMAIL] y"]
    assert (
        collect_by_doc_id(redact_personal_data(documents(spark, texts)), "text")
        == expected
    )


def test_redaction_skips_spans_with_negative_context(spark):
    texts = ["firmware version 1.2.3.4", "the server 1.2.3.4"]
    redacted = redact_personal_data(documents(spark, texts))
    assert collect_by_doc_id(redacted, "text") == [texts[0], "the server [IP]"]
    assert [len(spans) for spans in collect_by_doc_id(redacted, "spans")] == [1, 1]

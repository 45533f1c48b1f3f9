"""Tests for PII detection and redaction. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_documents, edge_case_rows, read_column
from tests.support import index_by_key
from tillroll.llm import jobs
from tillroll.llm.pii import KINDS, find_spans, redact, redact_pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(database=None, max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-_ (é🙂0",
                "@b.c",
                ".25",
                ".256",
                "007",
                "4111 1111 1111 1111",
                " dot ",
            ]
        )
    )
)
def test_unobfuscated_spans_match_reference_regexes(fragments):
    text = "".join(fragments)

    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "Jane dot Doe AT mail dot example DOT org"),
        ("email", "jane(at)example.org"),
        ("email", "jane07 at example.org"),
        ("email", "j\N{CYRILLIC SMALL LETTER A}ne＠ex\N{ZERO WIDTH SPACE}ample．org"),
        ("email", "jane.doe at example.org"),
        ("email", "jane @ example . org"),
        ("email", "j a n e @ e x a m p l e . o r g"),
        ("email", "jane -at- example -dot- org"),
        ("email", "jane  [at]   example  [dot]  org"),
        ("email", "&#106;ane&commat;example&#x2E;org"),
        ("email", "jane%40example.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "four one one one 1111 1111 １１１１"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("card", "4l11 1111 1I11 1111"),
        ("card", "four triple one, double one double one 1111 1111"),
        ("phone", "+1 555 oh one oh 23O5"),
        ("phone", "plus one (five five five) 010-zwei drei vier fünf"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguised):
    text = f"🙂 so\N{SOFT HYPHEN}ft two three, Émile: {disguised}; then more"

    assert [(span.kind, text[span.start : span.end]) for span in find_spans(text)] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon.",
        "one or two at the dot",
        "un point de vue",
        "v1.2.3",
        "see stay-at-home.example",
        "oh, double the oil by 40% &amp; stir a b c d e f",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text) == []


def test_redaction_merges_overlapping_spans_and_preserves_next_word():
    text = "call +4 111 111 111 119 un ami, a@b.org"

    assert redact(text, find_spans(text)) == "call <PHONE> un ami, <EMAIL>"


def test_adjacent_numbers_are_redacted_separately():
    text = "+1 (555) 010-2345 4111111111111111 4111111111111111 192.0.2.17"

    assert redact(text, find_spans(text)) == "<PHONE> <CARD> <CARD> <IP>"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "+1 ",
        "a@",
        "one ",
        " at a",
        "(",
        " ",
        "a ",
        "l",
        "a at a.",
        "&#1",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()

    find_spans(unit * 100_000)

    assert time.process_time() - start_time < 10


def test_redaction_preserves_columns_and_non_pii_text(spark):
    docs = edge_case_documents(spark, ["mail a@b.org now"])

    redacted_df = redact_pii(docs)

    assert redacted_df.columns == docs.columns
    assert redacted_df.select("doc_id", "text").collect() == edge_case_rows(
        ["mail <EMAIL> now"]
    )


def test_job_counts_and_hashes_unobfuscated_spans(spark, sample_dir):
    rows = index_by_key(jobs.personal_data_spans(spark, sample_dir), "doc_id")

    for doc_id, text in read_column(sample_dir, "documents", "text").items():
        spans, row = reference_spans(text), rows.pop(doc_id)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        reported = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row["spans"])
        ]
        assert [span for span in reported if span in spans] == spans
        assert all(
            reference_spans(text[start:end]) == [(kind, 0, end - start)]
            for kind, start, end in reported
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            serialized.count(kind) for kind in KINDS
        ]
    assert not rows

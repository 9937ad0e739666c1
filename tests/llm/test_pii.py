"""Test PII spans against reference regexes and disclosure scores against known counts. All PII here is synthetic."""

import hashlib
import random
import re
from math import log2

import pytest

from pairsignal.llm import pii, queries
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111 1111 1111"


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def expected_row(doc_id: int, text: str | None) -> dict:
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {f"n_{kind}": sum(span[2] == kind for span in spans) for kind in PATTERNS}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialised_spans.encode()).hexdigest(),
    }


def empty_terms_df(spark):
    return spark.range(0).selectExpr("'' AS term", "'' AS replacement")


def test_detected_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_x@",
        "1.2.3.4",
        "256",
        "007.",
        CARD_NUMBER,
        "+1 (202) 555-0100",
        *"+😀é .-\n9",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+30569309025904",
        f"1{CARD_NUMBER}",
        "1.2.3.999 0.0.0.0",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(spans_df))
    assert_same_rows(
        spans_df.drop("spans"), [expected_row(*entry) for entry in enumerate(texts)]
    )


def test_redaction_handles_overlapping_spans_edge_case_rows_and_long_texts(spark):
    cases = [
        (None, None),
        ("", ""),
        (
            f"😀 {CARD_NUMBER}, x@1.2.3.4 and +30569309025904.",
            "😀 [CARD], [EMAIL] and [PHONE].",
        ),
        ("é😀 write to a@b.c\n" * 20_000, "é😀 write to [EMAIL]\n" * 20_000),
        ("@ " + "a" * 300_000 + " " + "1 " * 200_000 + "9" * 200_000,) * 2,
        ("a@" + "b." * 100_000 + "c!", "[EMAIL]!"),
    ] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, [text for text, _ in cases], [None] * len(cases))
    )
    redacted_df = pii.sanitise(docs, empty_terms_df(spark))
    assert_same_rows(redacted_df.select("text"), [{"text": text} for _, text in cases])
    assert_conflicting_columns_preserved(redacted_df)


@pytest.fixture(scope="module")
def village():
    """Return texts where one email address always co-occurs with two rare words and another appears only in duplicates."""
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 5)} Quorvane harbourmaster ada@post.example, the end"
        for _ in range(40)
    ]
    texts += ["They say QUORVANE is nice."] + ["Zyxlor bob@post.example"] * 5
    return texts + [f"{generate_text(rng, 60)} harvest end" for _ in range(300)]


def test_revealing_terms_are_selected_by_disclosure_score_and_redacted(
    spark, village, join_method
):
    docs = make_documents_df(spark, village)
    terms = pii.revealing_terms(docs)
    rows_by_term = {row.term: row for row in terms.collect()}
    assert rows_by_term.keys() == {"quorvane", "harbourmaster", "ada"}
    assert rows_by_term["quorvane"].disclosure == pytest.approx(
        log2(40 / 41 * len(village) / 40) / log2(len(village) / 40)
    )

    redacted_texts = dict(pii.sanitise(docs, terms).collect())
    assert redacted_texts[0].endswith(" [REMOVED] har* [EMAIL], the end")
    assert (redacted_texts[40], redacted_texts[41]) == (
        "They say [REMOVED] is nice.",
        "Zyxlor [EMAIL]",
    )
    assert [redacted_texts[doc_id] for doc_id in range(46, len(village))] == village[
        46:
    ]


def test_revealing_terms_support_custom_detector_and_lower_threshold(spark, village):
    name_detector = pii.Detector("name", r"\bharbourmaster\b")
    terms = pii.revealing_terms(
        make_documents_df(spark, village), [name_detector], max_disclosure=0.9
    )
    assert {"quorvane", "post", "example"} <= {row.term for row in terms.collect()}


def test_sanitising_empty_table_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert pii.sanitise(docs, pii.revealing_terms(docs)).count() == 0

"""All addresses, numbers and accounts in these tests are synthetic or published examples."""

import hashlib
import random
import re
import time

import pytest

from tapelake.llm import pii, queries
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    make_documents_df,
)

SCANNER = pii.PiiScanner()


def extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def is_card(found: str) -> bool:
    digits = extract_digits(found)
    luhn_digits = "".join(
        str(digit << i % 2) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(extract_digits(luhn_digits)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_pii(text: str) -> list[tuple]:
    return [(span.kind, text[span.start : span.end]) for span in SCANNER.spans(text)]


def test_base_spans_match_reference_patterns_on_random_text():
    rng, seen_kinds = random.Random(6), set()
    fragments = [
        *"@@...-+ ()_é🚀\n01",
        "a",
        "b.c",
        "255",
        "256",
        "007",
        "1.2.",
        "4111 1111 ",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices([*fragments, " sample ", "4111111111111111"], k=14))
        expected = reference_spans(text)
        assert [
            span[:3] for span in SCANNER.spans(text) if span.kind in REFERENCE_PII_RULES
        ] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_PII_RULES)


@pytest.mark.parametrize(
    ("kind", "word", "valid", "invalid"),
    [
        ("card", "", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "", "DE89370400440532013000", "DE89370400440532013001"),
        ("ipv6", "", "2001:db8::8a2e:370:7334", "2001:12:31"),
        ("short_card", "visa", "4222222222222", "4222222222223"),
        ("local_phone", "Tel.", "(202) 555-0143", "555 01"),
        ("us_ssn", "SSN", "078-05-1120", "666-05-1120"),
        ("fr_nir", "NIR", "2 55 08 14 168 025 38", "2 55 08 14 168 025 39"),
        ("es_dni", "DNI", "12345678Z", "12345678A"),
    ],
)
def test_matches_are_validated_and_weak_patterns_require_context(
    kind, word, valid, invalid
):
    assert (kind, valid) in scan_pii(f"{word} {valid}, thanks")
    assert kind not in dict(scan_pii(f"{word} {invalid}, thanks"))
    assert (kind in dict(scan_pii(f"see {valid}, thanks"))) == (not word)


def test_only_nearby_context_words_affect_score():
    texts = [
        "10.0.0.1",
        "server 10.0.0.1",
        "10.0.0.1 version",
        "server" + " " * 60 + "10.0.0.1",
    ]
    assert [SCANNER.spans(text)[0].score for text in texts] == [0.7, 1.0, 0.5, 0.7]


def test_scans_long_near_matches_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "1.", "0", "a@", "+1", "2000:", "a."):
        assert scan_pii(f"@ {fragment * 200_000}\nme@mail.test")[-1] == (
            "email",
            "me@mail.test",
        )
    assert time.process_time() - start_time < 30


def test_redaction_masks_overlapping_spans_once(spark):
    docs = documents("🚀 10.0.0.1@mail.test or +1 (202) 555-0143.", "Clean", None)
    assert values(docs.select(pii.redact("text"))) == [
        None,
        "Clean",
        "🚀 <EMAIL> or <PHONE>.",
    ]
    assert documents().select(pii.find_spans("text")).isEmpty()


def test_query_matches_reference_spans_for_every_row(spark, medium_data, tmp_path):
    rows = values(queries.read_table(spark, medium_data, "documents"), "doc_id", "text")
    rows += [(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "é 1.2.3.4@a.b")
    ] * 2
    with_conflicting_columns(make_documents_df(rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_rows = queries.pii_spans(spark, str(tmp_path)).collect()
    texts_by_id = dict(rows)
    assert len(result_rows) == len(rows)
    for row in result_rows:
        spans = reference_spans(texts_by_id[row.doc_id] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert row[1:7] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

"""Tests for pattern-based and context-based PII detection. All addresses and numbers are synthetic."""

import random
import re

from streetpulse.llm import queries
from streetpulse.llm.personal_data import find_personal_data
from tests.compare import assert_same, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    make_documents_df,
    generate_text,
    sha256,
    read_texts,
    write,
)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def expected_pii_summary(doc_id: int, text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        sha256(",".join(span for kind_spans in spans for span in kind_spans)),
    )


def test_seed_spans_match_reference_regexes(spark, tmp_path, tables):
    rng = random.Random(7)
    parts = [
        *"..@@ -+(_aé\U0001f600",
        "1",
        "25",
        "256",
        "0007",
        "1.2.",
        "b.c",
        "4111 1111 1111 1111",
        "+1 555 0100 ",
    ]
    fuzzed_docs = [
        (doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(2000, 3000)
    ]
    rows = [*read_texts(tables), *EDGE_CASE_DOCUMENTS, *fuzzed_docs]
    actual = queries.personal_data_spans(
        spark, write(tmp_path, documents=make_document_table(rows))
    ).toArrow()
    assert_same(
        actual.drop_columns("spans"), [expected_pii_summary(*row) for row in rows]
    )
    assert all(
        sha256(re.sub(r",?context:\d+:\d+", "", row.spans)) == row.base_sha256
        for row in collect_records(actual)
    )


def test_context_bootstrapping_discovers_new_identifiers(spark, without_broadcasts):
    local_numbers = [f"555-01{number:02}" for number in range(30)]
    lines = [f"phone: +1 (555) 555-0{number:03}" for number in range(200)]
    lines += [
        f"{context} {value}"
        for value in local_numbers
        for context in ("phone:", "ring")
    ]
    lines += [
        "ring 0800/555019",
        f"elsewhere {local_numbers[0]}",
        "invoice 2024-0001",
        "+1 555 555 0199 rare",
    ]
    lines += ["copied +1 555 555 0198"] * 50 + ["copied 2024-0002"]
    lines += [
        f"mixed {value}"
        for n in range(20)
        for value in (f"192.0.2.{n}", f"u{n}@example.org")
    ]
    lines += ["mixed 2024-03"]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 3)} {line} {generate_text(-doc_id - 9999, 3)}",
        )
        for doc_id, line in enumerate(lines)
    ]
    spans = collect_records(
        find_personal_data(make_documents_df(spark, rows)).selectExpr(
            "doc_id", "inline(spans)"
        )
    )
    discovered = [span for span in spans if not span.is_seed]
    assert sorted(
        rows[span.doc_id][1][span.start : span.end] for span in discovered
    ) == sorted([*local_numbers, *local_numbers, local_numbers[0], "0800/555019"])
    assert all(
        span.kind == "phone" and 0.8 <= span.confidence < 1 for span in discovered
    )


def test_scans_long_repetitive_text_in_linear_time(spark):
    size = 300_000
    rows = list(
        enumerate(
            f"{fragment * size} x a@example.org"
            for fragment in ("a", "1", "1 ", "1.", "a@", "+1")
        )
    )
    actual_df = find_personal_data(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "spans[0].kind", "spans[0].end"
    )
    assert_same(
        actual_df.toDF("doc_id", "kind", "end"),
        [(doc_id, "email", len(text)) for doc_id, text in rows],
    )


def test_empty_input(spark):
    assert not collect_records(find_personal_data(make_documents_df(spark, [])))

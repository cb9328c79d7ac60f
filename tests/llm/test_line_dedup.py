"""Test line deduplication at its thresholds and against a pure-Python reference."""

from __future__ import annotations

import random
from collections import defaultdict

from daymart.llm.line_dedup import dedup_lines
from daymart.llm.words import WHITESPACE
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    ascii_lower,
    documents,
    generate_text,
)

RESULT_COLUMNS = ("document.doc_id", "document.text", "n_lines", "n_dropped")
FOOTER = "é" + "f" * 39


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE))

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)] - {None}
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or doc_id == max(doc_ids)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return expected


def test_dedup_requires_forty_code_points_and_five_documents(spark):
    rare, short = "r" * 40, FOOTER[:-1]
    rows = [
        (n, f"{rare}\n{short}\n \t{FOOTER.replace('f', 'F', n)}\r\n{rare}")
        for n in range(4)
    ]
    rows += [(9, f"{FOOTER}\n{short}\n{FOOTER}"), (5, FOOTER.upper())]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        *[(n, f"{rare}\n{short}\n{rare}", 4, 1) for n in range(4)],
        (5, FOOTER.upper(), 1, 0),
        (9, f"{FOOTER}\n{short}\n{FOOTER}", 3, 0),
    ]


def test_random_and_edge_case_rows_match_brute_force(spark, nothing_is_small):
    rng = random.Random(1)
    pool = [generate_text(rng, rng.randint(0, 12)) for _ in range(150)]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 8)))) for n in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *rows[:20],
        (3, FOOTER),
        (None, "\n".join(pool)),
    ]
    rows += [(n, FOOTER) for n in range(400, 500)] + [
        (-1, f"{FOOTER}\nkept\n" * 30_000)
    ]
    assert_same_rows(
        dedup_lines(documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force_line_dedup(rows),
    )


def test_preserves_other_columns(spark):
    docs = documents(spark, [(n, FOOTER) for n in range(5)])
    assert collect_sorted_rows(dedup_lines(docs), "document.*")[0] == (
        0,
        "",
        *INTERNAL_COLUMN_NAMES,
    )


def test_empty_table_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []

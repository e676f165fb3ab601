"""Test quality rules against a Python reference implementation and lines with known outcomes."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskloom.llm.quality import QualityRules, assess_quality, keep_clean_documents
from riskloom.llm.queries import quality_report, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_metrics(text: str | None, width: int) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    covered = {start + offset for start in repeat_starts for offset in range(width)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.mark.parametrize("width", [8, 5])
def test_base_metrics_match_python_reference(spark, width):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \na",
        "<b>#1</b> 5% & $2 | *",
        random_text(rng, 200_000, 5),
    ]
    texts += ["a " * count for count in range(4, 11)] + [
        random_text(rng, 60, 2) for _ in range(20)
    ]
    result = assess_quality(corpus(spark, texts), QualityRules(repeat_window=width))
    assert_rows(
        result.select(BASE_COLUMNS),
        [(n, *compute_base_metrics(t, width)) for n, t in enumerate(texts)],
    )


def test_removes_low_quality_lines_and_rejects_documents_with_excessive_loss(spark):
    body = random_text(random.Random(2), 80) + "."
    noise = "Home | News | Shop\nSign in\nWe use cookies.\nA heading\nBUY!! NOW!! CHEAP!! PILLS!!"
    texts = [
        f"{noise}\n\n{body}",
        body,
        body[:-1],
        f"{noise}\n{body[:60]}.",
        "Too short.",
    ]
    rows = assess_quality(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True, True, True, False, False]
    assert [row.base_failed for row in rows] == [False, False, False, False, True]
    first = rows[0]
    assert (first.clean_text, first.lost_chars) == (f"\n{body}", len(noise) + 1)
    assert (first.n_navigation_lines, first.n_boilerplate_lines) == (2, 1)
    assert first.n_punctuation_lines == 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    body = random_text(random.Random(3), 40) + "."
    rows = [(None, f"Menu\n{body}"), (1, body), (1, body), (2, None)]
    documents = with_conflicting_columns(
        create_docs_frame(spark, rows), "kept", "clean_text"
    )
    clean_df = keep_clean_documents(documents)
    assert clean_df.columns == documents.columns and conflicting_columns_preserved(
        clean_df.collect()
    )
    assert_rows(
        clean_df.select("doc_id", "text", "kept"),
        [(n, body, "mine") for n in (None, 1, 1)],
    )
    assert assess_quality(documents.limit(0)).count() == 0


def test_quality_report_matches_labels_without_shuffle(spark, sample_dir):
    report = quality_report(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report))
    labels = read_corpus_table(spark, sample_dir, "labels")
    labelled_df = report.filter("n_words >= 20").join(labels, "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97

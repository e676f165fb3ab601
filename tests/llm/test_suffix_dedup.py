"""Test suffix sorting against ``sorted``, and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from riskloom.llm.queries import read_corpus_table, repeated_passage_report
from riskloom.llm.suffix_dedup import remove_repeated_passages
from riskloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    apply_random_edits,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force(texts: list[str | None], length: int) -> list[tuple[bytes, list]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [17, 32, 100])
def test_suffix_sort_is_stable_with_long_common_prefixes(depth):
    rng = np.random.default_rng(depth)
    data = rng.choice(np.array([0, 1, 255], np.uint8), 5000, p=[0.97, 0.015, 0.015])
    starts = np.flatnonzero(rng.random(len(data) - depth + 1) < 0.7)
    prefixes = [data[start : start + depth].tobytes() for start in starts]
    order, is_new = sort_suffixes(data, starts, depth)
    assert order.tolist() == sorted(range(len(starts)), key=prefixes.__getitem__)
    assert [prefixes[index] for index in order[is_new]] == sorted(set(prefixes))


@pytest.mark.parametrize(("length", "block_runs"), [(100, 8192), (100, 8), (32, 64)])
def test_matches_brute_force(spark, length, block_runs):
    rng = random.Random(6)
    passage = random_text(rng, 60)
    base = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "de" * 80,
        "é" * 700,
        "xyz" * 34,
    ]
    texts += [
        f"<{size}>{passage[:size]}#{size}" for size in (300, 99, 100, 101, 31, 32)
    ]
    texts += [base[:60], base[60:120], base[:120]]
    texts += [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(30)]
    texts += [
        random_text(rng, 30) + passage[:70] + random_text(rng, 30, 2) for _ in range(40)
    ]
    texts += [random_text(rng, size) * 5 for size in range(1, 30)]
    result = remove_repeated_passages(corpus(spark, texts), length, block_runs).orderBy(
        "doc_id"
    )
    actual = [
        (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in result.collect()
    ]
    assert actual == brute_force(texts, length)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    rng = random.Random(7)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 400_000, 10**6)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, long_text + long_text[:5000]),
    ]
    rows += [(3, "z" * 1_000_000), (4, "A" + passage[::-1]), (4, "B" + passage[::-1])]
    documents = with_conflicting_columns(create_docs_frame(spark, rows), "kept_bytes")
    actual = remove_repeated_passages(documents).collect()
    assert conflicting_columns_preserved(actual)
    size = len(passage)
    assert_rows(
        [(row.doc_id, len(row.kept_bytes)) for row in actual],
        [
            (None, 0),
            (1, size),
            (1, size),
            (2, len(long_text)),
            (3, 1),
            (4, 1),
            (4, size + 1),
        ],
    )
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *sorted(read_corpus_table(spark, sample_dir)["doc_id", "text"].collect())
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (kept_bytes, spans) in zip(
            ids, (len(text.encode()) for text in texts), brute_force(texts, 100)
        )
    ]
    assert_rows(repeated_passage_report(spark, sample_dir), expected)

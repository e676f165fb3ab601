"""Test the n-gram Jaccard join and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from riskloom.llm.components import find_component_roots
from riskloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from riskloom.llm.queries import near_duplicate_report, read_corpus_table
from riskloom.llm.scratch import ScratchDirectory
from riskloom.runtime import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    apply_random_edits,
    random_text,
    create_docs_frame,
    connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, data_folder


def brute_force(
    texts: dict[int, str | None], width: int, threshold_percent: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]
    roots = connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_matches_brute_force(spark, width, percent):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two WORDS", "É", "é"]
    # These two texts share exactly 17 of 20 four-word shingles (Jaccard similarity 0.85).
    texts += [" ".join(f"t{index}" for index in range(count)) for count in (20, 23)]
    for base in (random_text(rng, size) for size in (30, 100, 400)):
        texts += [
            apply_random_edits(rng, base, rng.randrange(len(base) // 80 + 2))
            for _ in range(50)
        ]
        for _ in range(20):
            texts.append(base := apply_random_edits(rng, base, len(base) // 200 + 1))
    shared_prefix = random_text(rng, 100)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(30))}" for _ in range(40)
    ]
    texts += [random_text(rng, 30, 2 + width // 2) for _ in range(30)]
    texts += [random_text(rng, 9, 25) for _ in range(60)]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        corpus(spark, texts), width, percent / 100, 5000
    )
    assert_rows(
        result.drop("text"), brute_force(dict(enumerate(texts)), width, percent)
    )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    long_text = random_text(random.Random(9), 100_000)
    rows = [
        (None, "a b"),
        (5, "A B"),
        (None, "alone"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
        (2, None),
    ]
    rows += [(3, ""), (7, long_text), (6, long_text + " more")]
    documents = with_conflicting_columns(
        create_docs_frame(spark, rows), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and conflicting_columns_preserved(
        deduplicated.collect()
    )
    assert_rows(
        deduplicated["doc_id", "text"], [rows[index] for index in (1, 2, 3, 5, 6, 7, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    texts = dict(read_corpus_table(spark, data_dir)["doc_id", "text"].collect())
    assert_rows(near_duplicate_report(spark, data_dir), brute_force(texts, 4, 85))


def test_finds_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(10).sample(range(60), 60)
    edges = [*pairwise(chain), *((500, node) for node in range(100, 400)), (900, 900)]
    expected_roots = connected_components(range(1000), edges)
    with ScratchDirectory(spark, "test") as scratch:
        roots = find_component_roots(
            create_local_frame(spark, edges, "one long, other long"), scratch
        )
        assert_rows(
            roots,
            [(node, root) for node, root in expected_roots.items() if node != root],
        )

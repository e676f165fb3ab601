"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import xxhash64

from riskloom.llm.line_dedup import RARITY_BITS, _build_rarity_encoder, dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    apply_random_edits,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan


def brute_force(texts: list[str | None], threshold: Fraction) -> list[tuple]:
    seen, rows = [], []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & prev_words) < threshold * len(words | prev_words)
                for prev_words in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(("threshold", "bits"), [("0.8", 12), ("0.55", 3)])
def test_matches_brute_force(spark, request, threshold, bits):
    if bits == 3:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    base_lines = [
        random_text(rng, size, 150) for size in (1, 2, 4, 5, 9, 10, 20, 40, 300)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(7))
        for _ in range(600)
    ]
    lines += [random_text(rng, rng.randrange(1, 12), 12) for _ in range(200)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "d c b a",
        "a b c f\n\na b c f\n \na  b\tc f",
    ]
    texts += ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    result = dedup_lines(corpus(spark, texts), float(threshold), bits)
    assert_rows(result, brute_force(texts, Fraction(threshold)))


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    long_line = random_text(random.Random(5), 100_000, 10**6)
    rows = [
        (None, "a b\nc d"),
        (1, "a b"),
        (1, "a b"),
        (2, "e f\ng"),
        (2, "h\ne f"),
        (3, long_line),
    ]
    rows += [(4, long_line + " more"), (5, "again\n" * 50_000)]
    documents = with_conflicting_columns(
        create_docs_frame(spark, rows), "n_removed_lines"
    )
    actual = dedup_lines(documents, rarity_bits=12).collect()
    assert conflicting_columns_preserved(actual)
    assert sorted(row.n_removed_lines for row in actual if row.doc_id == 2) == [0, 1]
    assert_rows(
        [(row.doc_id, row.text) for row in actual if row.doc_id != 2],
        [
            (None, "c d"),
            (1, "a b"),
            (1, "a b"),
            (3, long_line),
            (4, ""),
            (5, "again\n"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(corpus(spark, []), rarity_bits=4).count() == 0


def test_rarity_table_serializes_to_one_byte_per_slot(spark):
    lines = spark.range(1024).selectExpr(
        "if(id = 0, 'rare', if(id < 5, 'few', 'many')) AS line"
    )
    encode_token = _build_rarity_encoder(lines, RARITY_BITS)
    tokens = lines.select("line", encode_token(xxhash64("line")).alias("token"))
    levels = {line: token >> 32 for line, token in tokens.collect()}
    assert levels == {"rare": 0, "few": 4, "many": 19}
    expression = tokens._jdf.queryExecution().optimizedPlan().expressions().last()
    serialized = spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize(
        expression
    )
    assert len(serialized) < 1.1 * 2**RARITY_BITS


def test_rarity_levels_are_looked_up_without_decoding_text(spark):
    lines = spark.range(1, 4096).selectExpr(
        "concat('word', int(log2(id + 0.5))) AS line"
    )
    tokens = lines.select(
        "line", _build_rarity_encoder(lines, 14)(xxhash64("line")).alias("token")
    )
    levels = {line: token >> 32 for line, token in tokens.collect()}
    assert levels == {f"word{power}": 2 * power for power in range(12)}
    assert (
        "ascii(" not in get_physical_plan(tokens)
        and not tokens.schema["token"].nullable
    )

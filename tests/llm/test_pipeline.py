"""Test the corpus pipeline stages on synthetic data, and the operators' scratch directories."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from riskloom.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from riskloom.llm.scratch import ScratchDirectory
from riskloom.llm.sentence_pieces import decode_pieces
from riskloom.runtime import get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
)
from tests.support import assert_rows

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    lines = [random_text(rng, 40) + "." for _ in range(7)]
    texts = {
        100: f"{lines[0]}\n{lines[1]}",
        101: f"Home | About | Contact\n{lines[2]}",
        102: " | ".join(lines[3].split()),
        103: f"{lines[0]}\n{lines[1]}",
        104: f"Well, {lines[1]}\n{lines[4]}",
        105: f"{lines[0]} {lines[1]}",
        106: random_text(rng, 50_000),
        None: lines[5],
    }
    rows = [
        *texts.items(),
        (107, lines[6]),
        (107, lines[6]),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows = [
        (doc_id, text, None, None if doc_id == 100 else "web", None)
        for doc_id, text in rows
    ]
    documents = with_conflicting_columns(
        create_docs_frame(spark, rows, EXTRA_COLUMNS), "kept", "size", "shard"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    paths = [str(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = list(map(spark.read.parquet, paths))
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    cleaned, line_deduped, doc_deduped, mixed = (
        df["doc_id", "text"].collect() for df in stage_dfs
    )
    assert (
        set(dict(cleaned)) == {*texts, 107} - {102} and dict(cleaned)[101] == lines[2]
    )
    assert set(dict(cleaned)) - set(dict(line_deduped)) == {103}
    assert dict(line_deduped)[104] == lines[4]
    assert_rows(doc_deduped, {row for row in line_deduped if row.doc_id != 105})
    assert set(mixed) == set(doc_deduped) and mixed.count((100, texts[100])) == 2

    decoded = decode_pieces(result, resolve_tokenizer_path(PIECE_MODEL_FILE)).collect()
    assert_rows([(row.doc_id, row.decoded_text) for row in decoded], mixed)
    assert conflicting_columns_preserved(decoded) and all(
        row.n_chars == len(row.decoded_text) for row in decoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_docs_frame(spark, [], EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_scratch_tables_use_shared_dir_and_are_cleaned_up_on_failure(spark):
    def list_scratch_dirs() -> list[Path]:
        return list(Path(get_shared_dir(spark)).glob("riskloom/doomed-*"))

    with pytest.raises(RuntimeError), ScratchDirectory(spark, "doomed") as scratch:
        assert scratch.table(spark.range(3)).count() == 3 and list_scratch_dirs()
        raise RuntimeError
    assert not list_scratch_dirs()

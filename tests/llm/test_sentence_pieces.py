"""Test segmentation sampling against exhaustive enumeration, and round trips with two decoders."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm.queries import (
    PIECE_MODEL_FILE,
    sampled_pieces,
    resolve_tokenizer_path,
)
from riskloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("sharpness", [0.0, 0.3])
def test_sampled_segmentations_match_exact_distribution(model, library, sharpness):
    text, n_samples = "there  is", 100_000
    paths = list(segmentations(library, f" {text}".replace(" ", "▁")))
    weights = np.exp(
        [sharpness * model.log_probabilities[list(path)].sum() for path in paths]
    )
    seeds = np.random.default_rng(14).integers(-(2**63), 2**63, n_samples)
    observed = Counter(
        map(
            tuple, model.sample(pa.array([text] * n_samples), seeds, sharpness).tolist()
        )
    )
    assert set(observed) <= set(paths)
    expected = n_samples * weights / weights.sum()
    assert (
        abs([observed[path] for path in paths] - expected) < 5 * np.sqrt(expected) + 3
    ).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" ▁ab\né"), min_size=1, max_size=4))
def test_any_text_round_trips(model, library, texts):
    ids = model.sample(pa.array(texts), np.arange(len(texts)), 0.2)
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert [library.decode(row) for row in ids.to_pylist()] == texts


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(15), 400_000), "ab" * 10_000]
    documents = with_conflicting_columns(
        create_docs_frame(spark, [(None, text) for text in texts]), "piece_ids"
    )
    actual = (
        decode_pieces(encode_pieces(documents, model_file), model_file)
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(texts) and conflicting_columns_preserved(actual)
    assert all(row["decoded_text"] == row["text"] for row in actual)
    ids_by_text = {row["text"]: row["piece_ids"] for row in actual}
    assert (ids_by_text[None], ids_by_text[""]) == (None, [])
    assert encode_pieces(corpus(spark, []), model_file).collect() == []


def test_sampling_depends_only_on_key_and_seed(spark, model_file):
    text = (
        "Reproducible segmentations regularize the training of translation models. " * 5
    )

    def sample_segmentations(rows: list, seed: int = 0) -> set:
        encoded = encode_pieces(
            create_docs_frame(spark, rows), model_file, seed=seed
        ).collect()
        return {tuple(row.piece_ids) for row in encoded if row.text == text}

    baseline = sample_segmentations([(1, text)])
    assert (
        sample_segmentations([*enumerate(EDGE_CASE_TEXTS * 3), (1, text), (1, text)])
        == baseline
    )
    assert (
        len(
            baseline
            | sample_segmentations([(2, text)])
            | sample_segmentations([(1, text)], seed=1)
        )
        == 3
    )


def test_encoding_is_lossless_on_sample_data(spark, sample_dir):
    pieces = sampled_pieces(spark, sample_dir)
    assert pieces.selectExpr("every(lossless AND n_pieces > 0)").first()[0]

"""Test range coder and token store round trips against the reference tokenizer."""

from __future__ import annotations

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from riskloom.llm.byte_bpe import CachingTokenizer
from riskloom.llm.queries import (
    BYTE_BPE_FILE,
    read_corpus_table,
    token_store_index,
    resolve_tokenizer_path,
)
from riskloom.llm.range_coder import CorruptBlockError, decode_block, encode_block
from riskloom.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "a",
    "é",
    "1",
    "'",
    "s",
    "!",
    "<",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def both(request) -> tuple[Tokenizer, CachingTokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingTokenizer(tokenizer_json)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n_ids", [0, 1, 513, 100_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, 1 << 19])
def test_blocks_round_trip(n_ids, vocabulary):
    ids = np.random.default_rng(n_ids).integers(vocabulary, size=n_ids)
    ids[n_ids // 2 :] = vocabulary - 1
    assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_range_coder_adapts_to_each_context_order():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(12)
    assert bits_per_id(rng.integers(16, size=200_000)) < 4.4
    assert bits_per_id(np.arange(200_000) % 1001) < 0.6
    # Order-2 sequence: each id is determined by the previous two, but not by either alone.
    ids = [1, 1]
    while len(ids) < 200_000:
        ids.append((ids[-1] + 5 * ids[-2]) % 29)
    assert bits_per_id(np.array(ids)) < 0.8


def test_detects_corruption_at_any_block_offset():
    block = encode_block(np.arange(100), 100)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="below the vocabulary"):
        encode_block(np.array([100]), 100)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_caching_tokenizer_matches_reference(both, texts):
    ids, offsets = both[1].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(both[0], text) for text in texts
    ]


def test_invalid_utf8_does_not_shift_ids_of_other_words(both):
    # The invalid bytes are synthetic test data.
    text = b"first bro\xffken second\xc3 third"
    ids, _ = both[1].encode(pa.array([text]))
    assert ids.tolist() == encode_token_ids(both[0], text.decode(errors="replace"))
    assert both[1].encode(pa.array([" third"]))[0].tolist() == encode_token_ids(
        both[0], " third"
    )


def test_full_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr("riskloom.llm.byte_bpe._CACHE_BYTES", 2000)
    for text in (random_text(random.Random(seed), 200, 300) for seed in range(5)):
        assert both[1].encode(pa.array([text]))[0].tolist() == encode_token_ids(
            both[0], text
        )


def test_store_preserves_all_rows_in_order(spark, tmp_path, plain, as_if_large):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, 100) for _ in range(100)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    path = str(tmp_path / "store")
    documents = with_conflicting_columns(create_docs_frame(spark, rows), "ids")
    write_token_store(
        documents, path, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=2, block_ids=2000
    )
    actual = read_token_store(spark, path).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert (row.doc_id, row.start, row.ids) == (
            doc_id,
            start,
            [*encode_token_ids(plain, text), 2],
        )
        start += row.n_tokens

    # Deliberately corrupt the stored blocks.
    corrupted_df = spark.read.parquet(path).withColumn(
        "block", overlay("block", lit(b"oops"), 20)
    )
    corrupted_df.write.parquet(f"{path}-damaged")
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_token_store(spark, f"{path}-damaged").collect()


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        corpus(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_store_index_matches_reference_on_sample_data(spark, sample_dir, plain):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_corpus_table(spark, sample_dir)["doc_id", "text"].collect()
    ):
        ids = [*encode_token_ids(plain, text), 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(token_store_index(spark, sample_dir), expected)

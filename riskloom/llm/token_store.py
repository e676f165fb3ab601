"""Store a corpus as range-coded token ids, sorted by ascending ``doc_id``.

The store is a directory of Parquet files, so Spark commits it atomically on any file system. Each
row holds one ``range_coder`` block with the ids and lengths of its documents. ``shard`` is the
file's sequence number, and ``offset`` is the number of tokens preceding the block in its shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.llm.byte_bpe import CachingTokenizer
from riskloom.llm.ragged import list_array, counts_to_offsets
from riskloom.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_crc32,
)
from riskloom.llm.scratch import releasing_shuffles
from riskloom.llm.tasks import ddl_to_arrow_schema, ship_package, iter_slices
from riskloom.llm.text import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty

IDS_PER_BLOCK = 1 << 21

_BLOCKS_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)
_SLICE_BYTES = 6 << 20

# Rows are megabytes in size, so the Parquet writer must check the page size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token store to a new directory.

    A block is flushed at the first document boundary at or after ``block_ids`` tokens, so a very
    long text produces an oversized block. A NULL or empty text is stored as just ``end_id``. Rows
    are not deduplicated. NULL ids sort last, and texts sharing an id are ordered by hash. Other
    columns are ignored, and empty input produces an empty store.
    """
    spark = documents_df.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    ship_package(spark)
    arrow_schema = ddl_to_arrow_schema(_BLOCKS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        shard = TaskContext.get().partitionId()
        offset = 0
        vocab_size = max(tokenizer.vocabulary, end_id + 1)
        for block in _rebatch_into_blocks(
            _tokenized(batches, tokenizer, end_id), block_ids
        ):
            ids = pc.list_flatten(block["ids"]).to_numpy()
            doc_index = (
                block["doc_id"].to_pylist(),
                pc.list_value_length(block["ids"]).to_pylist(),
            )
            row = shard, offset, len(ids), *doc_index, encode_block(ids, vocab_size)
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)
            offset += len(ids)

    texts_df = documents_df.select(
        *document_key(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*DOCUMENT_KEY_COLUMNS).sortWithinPartitions(
        *DOCUMENT_KEY_COLUMNS
    )
    with releasing_shuffles(spark):
        sorted_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.options(
            **_WRITER_OPTIONS
        ).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's token ``ids``, token count, CRC-32 and ``start`` offset in the corpus.

    Every block is decoded and validated, even if ``with_ids=False``. A corrupt block fails the job.
    """
    ship_package(spark)
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    tokens_per_shard = dict(
        sorted(blocks_df.groupBy("shard").agg(F.sum("n_ids")).collect())
    )
    shard_starts = dict(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )
    schema = _DOCUMENTS_SCHEMA if with_ids else _DOCUMENTS_SCHEMA.rpartition(", ")[0]
    arrow_schema = ddl_to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            ids, offsets = decode_block(row["block"]), counts_to_offsets(row["lengths"])
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the block does not hold the documents that its row lists"
                )
            doc_starts = shard_starts[row["shard"]] + row["offset"] + offsets[:-1]
            checksums = [
                ids_crc32(ids[start:stop]) for start, stop in pairwise(offsets)
            ]
            token_columns = (
                [list_array(ids.view(np.int32), offsets)] if with_ids else []
            )
            columns = [
                row["doc_ids"],
                doc_starts,
                row["lengths"],
                checksums,
                *token_columns,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return blocks_df.mapInArrow(decode_partition, schema)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> CachingTokenizer:
    """Load one tokenizer per worker process so its cache is reused across the worker's tasks."""
    # Each task has a single core, so disable multithreading in the tokenizers library.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _tokenized(
    batches: Iterator[pa.RecordBatch], tokenizer: CachingTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][row_slice])
            with_eos = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": list_array(*with_eos)}
            )


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.Table]:
    """Regroup rows into blocks, flushing after the row that reaches ``block_ids`` tokens."""
    buffer, remaining = [], block_ids
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], block_ids
    if buffer:
        yield pa.Table.from_batches(buffer)

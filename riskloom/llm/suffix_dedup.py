"""Exact substring deduplication across a corpus using blockwise suffix sorting.

Suffixes are bucketed by their anchor (minimizer): the smallest hash of a 32-byte window within
their first ``min_bytes`` bytes. Suffixes that match on those bytes share a bucket. Adjacent suffixes
usually share an anchor, so each run of them is shuffled as one short text fragment. A bucket with a
single run has no duplicates, so its text is never shuffled. The other buckets are sorted in
bounded-size blocks, and the earliest suffix in each group of duplicates is kept as the original.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from riskloom.llm.ragged import (
    changes,
    flatten_bytes,
    list_array,
    counts_to_offsets,
    concat_ranges,
    runs,
)
from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.suffix_sort import sort_suffixes
from riskloom.llm.tasks import ddl_to_arrow_schema, map_slices, sliced_udf
from riskloom.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    let,
    text_or_empty,
    unpack_row,
)
from riskloom.operators.rows import union_all

ANCHOR_BYTES = 32
BLOCK_RUNS = 1 << 13

# Sort buckets in multiple passes to limit how much of their text is on disk at once.
_PASSES = 2
_MAX_RUN = 128
_HASHING_SLICE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_KEY = list(DOCUMENT_KEY_COLUMNS)
_RUNS_SCHEMA = (
    "doc_order long, doc_hash long, start int, count int, anchor long, weight int"
)
_ORIGINALS_SCHEMA = (
    "doc_order long, doc_hash long, start int, count int, contested binary"
)
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, runs_per_block: int = BLOCK_RUNS
) -> DataFrame:
    """Add ``kept_bytes``, each row's deduplicated UTF-8 text, and its ``removed_spans``.

    A byte is removed if it lies in a ``min_bytes``-byte substring that also starts earlier: under a
    smaller ``doc_id`` (NULLs last), or earlier in the same text, including overlaps. Substrings are
    matched against the input and never cross documents. A span may split a multibyte character.
    ``runs_per_block`` limits how much a task sorts at once and does not affect the result.

    NULL text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. A task needs about 40 bytes
    of memory per byte of its longest text. Existing columns with the output names are overwritten.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}")
    spark = documents.sparkSession
    text = text_or_empty().cast("binary").alias("text")
    texts = documents.select(*document_key(), text)
    with ScratchDirectory(spark, "suffix-dedup") as scratch:
        candidates = scratch.table(
            _find_candidate_runs(texts, min_bytes, runs_per_block, scratch)
        )
        pass_dfs = (
            candidates.filter(f"pmod(anchor, {_PASSES}) = {n}") for n in range(_PASSES)
        )
        originals = union_all(
            scratch.table(_find_block_originals(texts, df, runs_per_block, min_bytes))
            for df in pass_dfs
        )
        marks = _build_run_markers(candidates, 1).union(
            _build_run_markers(_resolve_split_buckets(originals, min_bytes), -1)
        )
        marks = materialize_shared(
            marks.groupBy(_KEY).agg(collect_set("mark").alias("marks")), "repeats"
        )

    remove_spans_udf = sliced_udf(
        spark, partial(_remove_repeated_spans, min_bytes=min_bytes), _RESULT_SCHEMA
    )
    joined = pack_row(documents, *document_key()).join(marks, _KEY, "left")
    result = remove_spans_udf(col("row.text").cast("binary"), "marks")
    return unpack_row(
        joined, kept_bytes=result.kept_bytes, removed_spans=result.removed_spans
    )


def _find_candidate_runs(
    texts: DataFrame, min_bytes: int, runs_per_block: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return runs whose bucket may contain duplicates, with its split count as ``parts``."""
    find_runs = partial(_find_anchor_runs, min_bytes=min_bytes)
    all_runs = map_slices(texts, find_runs, _RUNS_SCHEMA)
    buckets = (
        all_runs.groupBy("anchor").agg(F.sum("weight").alias("size")).filter("size > 1")
    )
    n_parts = ceil(col("size") / runs_per_block).alias("parts")
    return all_runs.join(scratch.table(buckets.select("anchor", n_parts)), "anchor")


def _find_anchor_runs(batch: pa.RecordBatch, min_bytes: int) -> list:
    """Find runs of adjacent suffixes sharing an anchor. Runs that may self-match get weight 2."""
    data, offsets = flatten_bytes(batch["text"])
    anchors, is_anchor_start = _compute_anchors(data, min_bytes)
    # Find where each text's suffixes become shorter than min_bytes.
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = changes(anchors)
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    n_splits = -(-np.diff(boundaries) // _MAX_RUN)
    starts = np.repeat(boundaries[:-1], n_splits) + _MAX_RUN * concat_ranges(
        0, n_splits
    )
    counts = np.diff(starts, append=len(data))
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, counts, rows = (
        values[starts < stops[rows]] for values in (starts, counts, rows)
    )

    # Two suffixes in a run can only match if the anchor recurs after leaving the sliding window.
    anchor_starts = np.flatnonzero(is_anchor_start)
    anchor_repeats = np.searchsorted(
        anchor_starts, starts + counts - 1
    ) > np.searchsorted(anchor_starts, starts)
    keys = (batch[name].take(rows) for name in DOCUMENT_KEY_COLUMNS)
    return [
        *keys,
        starts - offsets[rows],
        counts,
        anchors[starts].view(np.int64),
        1 + anchor_repeats,
    ]


def _compute_anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's anchor and whether the anchor's window starts at that position."""
    anchors = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    is_anchor_start = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _HASHING_SLICE_BYTES):
        chunk = slice(start, start + _HASHING_SLICE_BYTES)
        minima = hashes = _hash_windows(data[start : chunk.stop + min_bytes - 1])
        width = 1
        target_width = min_bytes - ANCHOR_BYTES + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors[chunk], is_anchor_start[chunk] = minima, minima == hashes[: len(minima)]
    return anchors, is_anchor_start


def _hash_windows(data: np.ndarray) -> np.ndarray:
    """Hash every sliding window of ``ANCHOR_BYTES`` bytes."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    width = 8
    while width < ANCHOR_BYTES:
        left = hashes[:-width]
        hashes = ((left ^ (left >> 29)) + hashes[width:]) * _HASH_MULTIPLIER
        width = 2 * width
    return hashes


def _deduplicate_fragments(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract and deduplicate the text fragments of candidate runs.

    Keeps the earliest copy of each fragment, since only that copy can contain first occurrences.
    """
    run = struct("start", "count", "anchor", "weight", "parts")
    runs_by_doc = candidates.groupBy(_KEY).agg(collect_set(run).alias("runs"))

    def extract_fragments(text: Column) -> Column:
        def extract_fragment(run: Column) -> Column:
            return substring(text, run.start + 1, run["count"] + min_bytes - 1)

        return transform(
            "runs", lambda run: run.withField("fragment", extract_fragment(run))
        )

    return (
        texts.join(runs_by_doc, _KEY)
        .select(*_KEY, inline(let(col("text"), extract_fragments)))
        .groupBy("anchor", "fragment", "weight", "parts")
        .agg(F.min(struct(*_KEY, "start")).alias("place"))
        .select("anchor", "fragment", "weight", "parts", "place.*")
    )


def _find_block_originals(
    texts: DataFrame, candidates: DataFrame, runs_per_block: int, min_bytes: int
) -> DataFrame:
    """Return the runs of suffixes that are first occurrences within their block.

    Runs from a bucket that is split across blocks include their text in the ``contested`` column.
    """
    arrow_schema = ddl_to_arrow_schema(_ORIGINALS_SCHEMA)

    def deduplicate_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
        )
        data, offsets = flatten_bytes(block["fragment"].combine_chunks())
        counts = np.diff(offsets) - min_bytes + 1
        is_original = np.zeros(len(data), bool)
        is_original[concat_ranges(offsets[:-1], counts)] = True

        _, bucket_ids = np.unique(block["anchor"], return_inverse=True)
        is_candidate = np.bincount(bucket_ids, block["weight"])[bucket_ids] > 1
        suffixes = concat_ranges(offsets[:-1][is_candidate], counts[is_candidate])
        order, is_group_start = sort_suffixes(data, suffixes, min_bytes)
        is_original[suffixes[order]] = is_group_start

        starts, lengths = runs(is_original)
        starts, lengths = starts[is_original[starts]], lengths[is_original[starts]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        originals = block.drop("fragment").take(rows)
        unresolved_fragments = [
            (
                data[start : start + length + min_bytes - 1].tobytes()
                if n_parts > 1
                else None
            )
            for start, length, n_parts in zip(
                starts, lengths, originals["parts"].to_numpy()
            )
        ]
        positions = originals["start"].to_numpy() + starts - offsets[rows]
        return pa.table(
            [*originals.select(_KEY).columns, positions, lengths, unresolved_fragments],
            schema=arrow_schema,
        )

    fragments = _deduplicate_fragments(texts, candidates, min_bytes)
    salt = pmod(xxhash64("fragment"), "parts")
    n_blocks = candidates.count() // runs_per_block + 1
    blocks = fragments.withColumn(
        "block", pmod(xxhash64("anchor", salt), lit(n_blocks))
    )
    return blocks.groupBy("block").applyInArrow(deduplicate_block, _ORIGINALS_SCHEMA)


def _resolve_split_buckets(originals: DataFrame, min_bytes: int) -> DataFrame:
    """Return global first occurrences, keeping the earliest across each split bucket's parts."""
    position = struct(*_KEY, (col("start") + col("step")).alias("start"))
    resolved = (
        originals.filter("contested IS NOT NULL")
        .withColumn("step", explode(sequence(lit(0), col("count") - 1)))
        .groupBy(substring("contested", col("step") + 1, min_bytes))
        .agg(F.min(position).alias("place"))
        .select("place.*", lit(1).alias("count"))
    )
    return originals.filter("contested IS NULL").drop("contested").unionByName(resolved)


def _build_run_markers(suffix_runs: DataFrame, sign: int) -> DataFrame:
    mark = struct("start", "count", lit(sign).alias("sign"))
    return suffix_runs.select(*_KEY, mark.alias("mark"))


def _remove_repeated_spans(
    texts: pa.Array, marks: pa.Array, min_bytes: int
) -> pa.Array:
    """Remove the duplicate spans, which start at candidate suffixes not marked as originals."""
    data, offsets = flatten_bytes(texts)
    start, count, sign = (column.to_numpy() for column in marks.flatten().flatten())
    start = start + np.repeat(offsets[:-1], marks.value_lengths().fill_null(0))
    span_starts, span_stops = _find_covered_intervals(start, start + count, sign)
    # Offset each text by its row index so that spans from adjacent texts do not merge.
    rows = np.searchsorted(offsets, span_starts, "right") - 1
    span_starts, span_stops = _find_covered_intervals(
        span_starts + rows, span_stops + rows + min_bytes - 1, np.ones_like(span_starts)
    )
    rows = np.searchsorted(offsets + np.arange(len(offsets)), span_starts, "right") - 1
    span_starts, lengths = span_starts - rows, span_stops - span_starts

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(span_starts, lengths)] = False
    kept_bytes = [
        data[a:b][keep_mask[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])
    ]
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[rows], lengths], ["start", "length"]
    )
    spans = list_array(
        spans, counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, spans], ["kept_bytes", "removed_spans"]
    )


def _find_covered_intervals(
    starts: np.ndarray, stops: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges where the signs of the covering intervals have a positive sum."""
    points, inverse = np.unique(np.concatenate([starts, stops]), return_inverse=True)
    is_covered = np.cumsum(np.bincount(inverse, np.concatenate([signs, -signs]))) > 0
    boundaries = points[np.flatnonzero(np.diff(is_covered, prepend=False))]
    return boundaries[::2], boundaries[1::2]

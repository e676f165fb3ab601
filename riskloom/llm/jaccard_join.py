"""Near-duplicate document clustering using an exact, vertically partitioned set similarity join.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017.
Shingles are range-partitioned by hash into fragments, which splits each set into segments. Two
counts are computed per fragment and then summed:

1. the shingles unique to each set, used to prune sets that have too many to match another;
2. the overlap between two sets, for candidate pairs that share one of their rarest shingles.

A group of m near-duplicates has about m * m links, but m are enough to connect it. Each set is
therefore first compared with a pivot for each of its rare shingles: the most representative set
containing that shingle. After that, only pairs from different components are compared. Every link
that could merge two components is still checked.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from riskloom.llm.components import find_component_roots, with_root
from riskloom.llm.ragged import list_array, counts_to_offsets, counts_to_row_ids, runs
from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.shingles import build_shingle_sets
from riskloom.llm.similarity import JaccardThreshold
from riskloom.llm.tasks import SLICE_ROWS, map_slices
from riskloom.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    text_or_empty,
    unpack_row,
)
from riskloom.operators.joins import LookupTable

FRAGMENT_SHINGLES = 1 << 21

# Overlaps are counted in 2 ** _OVERLAP_FRAGMENT_BITS fragments.
_OVERLAP_FRAGMENT_BITS = 3
_SIGNATURE_WORDS = 16
_KEY = list(DOCUMENT_KEY_COLUMNS)

# Sets are identified by a 128-bit digest. The first 64 bits suffice as the key for summing counts.
_DIGEST = ["holder", "digest_rest"]
_MULTIPLE_HOLDERS = 0
_SEGMENTS_SCHEMA = (
    "fragment int, holders array<long>, lengths array<int>, codes array<int>"
)
_COUNTS_SCHEMA = "tally long, holders array<long>, counts array<int>"


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    fragment_shingles: int = FRAGMENT_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles (see ``build_shingle_sets``)
    have a Jaccard similarity of at least ``threshold``. Each connected component is identified by
    its smallest ``doc_id``, and that document is kept. ``fragment_shingles`` bounds the number of
    shingles a task counts at once.

    Texts that are NULL or contain no words have no links. NULL ids sort last, so a component's id
    is NULL only if all of its ids are NULL. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by hash. Texts are never
    truncated. Existing columns with the output names are overwritten.
    """
    jaccard = JaccardThreshold(threshold, _SIGNATURE_WORDS)
    texts = documents.select(
        *document_key(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    with ScratchDirectory(documents.sparkSession, "jaccard-join") as scratch:
        fingerprints = scratch.table(_fingerprint_documents(texts, width))
        sets = scratch.table(_deduplicate_sets(fingerprints))
        candidate_sets = scratch.table(
            _filter_candidate_sets(texts, sets, width, jaccard, fragment_shingles)
        )
        segments = scratch.table(
            _filter_shared_shingles(texts, candidate_sets, width, scratch)
        )
        roots = _cluster_similar_sets(candidate_sets, segments, jaccard, scratch)
        groups = materialize_shared(
            _assign_document_groups(fingerprints, with_root(sets, roots), scratch),
            "near-duplicates",
        )
    grouped_df = pack_row(documents, *document_key()).join(groups, _KEY, "left")
    return unpack_row(
        grouped_df, **{name: col(name) for name in groups.drop(*_KEY).columns}
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns."""
    grouped_df = find_near_duplicate_groups(
        pack_row(documents, "doc_id", "text"), width, threshold
    )
    canonical_df = pack_row(unpack_row(grouped_df.filter("kept")), *document_key())
    return unpack_row(canonical_df.dropDuplicates(_KEY))


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _fingerprint_documents(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and digest of each document's shingle set."""

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        sets = build_shingle_sets(batch["text"], width)
        return [
            *batch.drop_columns("text").columns,
            list(map(len, sets)),
            *_hash_sets(sets).T,
        ]

    schema = "doc_order long, doc_hash long, doc_id long, size long, holder long, digest_rest long"
    return map_slices(texts, fingerprint_batch, schema).dropDuplicates(_KEY)


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a ``node`` id and its ``first`` document."""
    return (
        fingerprints.filter("size > 0")
        .groupBy(*_DIGEST, "size")
        .agg(F.min(struct(*_KEY, "doc_id")).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _filter_candidate_sets(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    jaccard: JaccardThreshold,
    fragment_shingles: int,
) -> DataFrame:
    """Keep the sets with enough shared shingles to possibly reach the similarity threshold."""
    n_sets, n_shingles = sets.selectExpr(
        "count(*)", "coalesce(sum(size * copies), 0)"
    ).first()
    n_fragments = n_shingles // fragment_shingles + 1
    # A set has at most one partial count per fragment, and no more counts than it has shingles.
    n_buckets = min(n_sets * n_fragments, n_shingles) // (fragment_shingles // 4) + 1
    partition_batch = partial(_partition_shingles, width=width, n_fragments=n_fragments)
    unshared_counts = (
        map_slices(texts.select("text"), partition_batch, _SEGMENTS_SCHEMA)
        .groupBy("fragment")
        .applyInArrow(
            lambda fragment: _count_unshared_shingles(fragment, n_buckets),
            _COUNTS_SCHEMA,
        )
        .groupBy("tally")
        .applyInArrow(_sum_counts, "holder long, n_private long")
    )
    return (
        sets.join(unshared_counts, "holder", "left")
        .filter(coalesce("n_private", lit(0)) < jaccard.prefix_length(col("size")))
        .select("node", "size", *(f"first.{name}" for name in _KEY))
    )


def _partition_shingles(batch: pa.RecordBatch, width: int, n_fragments: int) -> list:
    """Partition a batch's shingles into one row of segments per fragment, as 32-bit hash codes.

    A shingle shared by several sets is emitted only once, so frequent shingles do not cause skew.
    Hash collisions make a shingle look shared, which can only add false-positive candidates.
    """
    sets = build_shingle_sets(batch["text"], width)
    set_hashes, first_indices = np.unique(_hash_sets(sets)[:, 0], return_index=True)
    sets = [sets[i] for i in first_indices]
    # Pack the set index into the low bits so that a single sort orders by shingle, then by set.
    packed = np.sort(
        np.concatenate(sets) & -SLICE_ROWS | counts_to_row_ids(list(map(len, sets)))
    )
    starts, set_counts = runs(packed & -SLICE_ROWS)
    packed = packed[starts]
    set_indices = np.where(set_counts > 1, len(set_hashes), packed % SLICE_ROWS)
    fragment_ids = ((packed >> 32) + (1 << 31)) * n_fragments >> 32

    segment_ids = fragment_ids * (len(set_hashes) + 1) + set_indices
    order = np.argsort(segment_ids)
    starts, lengths = runs(segment_ids[order])
    fragment_ids = fragment_ids[order[starts]]
    set_indices = set_indices[order[starts]]
    offsets = np.append(runs(fragment_ids)[0], len(fragment_ids))
    return [
        fragment_ids[offsets[:-1]],
        list_array(np.append(set_hashes, _MULTIPLE_HOLDERS)[set_indices], offsets),
        list_array(lengths.astype(np.int32), offsets),
        list_array(
            (packed[order] // SLICE_ROWS).astype(np.int32),
            counts_to_offsets(lengths)[offsets],
        ),
    ]


def _count_unshared_shingles(fragment: pa.Table, n_buckets: int) -> pa.Table:
    """Count the shingles unique to each set in a fragment, returning one row per hash bucket."""
    set_hashes, lengths, codes = _flatten_list_columns(
        fragment, "holders", "lengths", "codes"
    )
    set_hashes, set_indices = np.unique(set_hashes, return_inverse=True)
    packed = np.sort(codes.astype(np.int64) << 32 | np.repeat(set_indices, lengths))
    starts, counts = runs(packed >> 32)
    unshared = packed[starts][packed[starts] == packed[starts + counts - 1]]
    n_unshared = np.bincount(unshared.astype(np.uint32), minlength=len(set_hashes))
    output_indices = np.flatnonzero(
        (n_unshared > 0) & (set_hashes != _MULTIPLE_HOLDERS)
    )
    output_indices = output_indices[np.argsort(set_hashes[output_indices] % n_buckets)]
    set_hashes, counts = set_hashes[output_indices], n_unshared[output_indices].astype(
        np.int32
    )
    starts, lengths = runs(set_hashes % n_buckets)
    list_columns = (
        list_array(values, counts_to_offsets(lengths))
        for values in (set_hashes, counts)
    )
    return pa.table(
        [set_hashes[starts] % n_buckets, *list_columns], ["tally", "holders", "counts"]
    )


def _sum_counts(tally: pa.Table) -> pa.Table:
    set_hashes, counts = _flatten_list_columns(tally, "holders", "counts")
    set_hashes, set_indices = np.unique(set_hashes, return_inverse=True)
    return pa.table(
        {
            "holder": set_hashes,
            "n_private": np.bincount(set_indices, counts).astype(np.int64),
        }
    )


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _filter_shared_shingles(
    texts: DataFrame, sets: DataFrame, width: int, scratch: ScratchDirectory
) -> DataFrame:
    """Build each set's segments, dropping shingles that occur in only one of the sets."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles = build_shingle_sets(batch["text"], width)
        return [
            batch["node"].take(counts_to_row_ids(list(map(len, shingles)))),
            np.concatenate(shingles),
        ]

    candidate_texts = (
        LookupTable(sets, _KEY)
        .attach_to(texts)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    postings = scratch.table(
        map_slices(candidate_texts, explode_shingles, "node long, shingle long")
    )
    frequencies = scratch.table(postings.groupBy("shingle").count().filter("count > 1"))
    return (
        postings.join(frequencies, "shingle")
        .groupBy(
            "node", shiftright("shingle", 64 - _OVERLAP_FRAGMENT_BITS).alias("fragment")
        )
        .agg(collect_list(struct("count", "shingle")).alias("segment"))
    )


def _cluster_similar_sets(
    sets: DataFrame,
    segments: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Cluster similar sets into connected components and return their roots."""
    postings = scratch.table(_build_prefix_postings(sets, segments, jaccard))
    pivot_node = min_by("node", col("n_private") / col("size")).alias("node")
    pivots = postings.groupBy("shingle").agg(pivot_node, count("*").alias("n_holders"))
    pivots = scratch.table(
        pivots.filter("n_holders > 1").join(postings, ["shingle", "node"])
    )

    def find_links(
        probe_df: DataFrame, index_df: DataFrame, group_col: str
    ) -> DataFrame:
        pairs = (
            probe_df.alias("one")
            .join(index_df.alias("other"), "shingle")
            .filter(f"one.{group_col} <> other.{group_col}")
            .filter(
                jaccard.filters_allow(unsigned=expr("one.n_private + other.n_private"))
            )
            .selectExpr(
                "one.node",
                "other.node AS other",
                "one.size",
                "other.size AS other_size",
            )
        )
        return _verify_candidate_pairs(
            scratch.table(pairs.distinct()), segments, jaccard
        )

    roots = find_component_roots(find_links(postings, pivots, "node"), scratch)
    postings = scratch.table(with_root(postings, roots))
    pivot_roots = scratch.table(with_root(pivots, roots).select("shingle", "root"))
    unmatched_postings = postings.join(pivot_roots, ["shingle", "root"], "left_anti")
    return find_component_roots(
        roots.union(find_links(unmatched_postings, postings, "root")), scratch
    )


def _build_prefix_postings(
    sets: DataFrame, segments: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Build an inverted index of the shared shingles in each set's prefix.

    Shingles are ordered rarest first, so unshared ones occupy the leading prefix positions.
    """
    rarest_first = sort_array(flatten(collect_list("segment"))).shingle
    sorted_sets = (
        segments.groupBy("node").agg(rarest_first.alias("shingles")).join(sets, "node")
    )
    n_unshared = col("size") - size("shingles")
    shared_prefix_length = greatest(
        jaccard.prefix_length(col("size")) - n_unshared, lit(0)
    )
    prefixes = sorted_sets.select(
        *(
            "node",
            "size",
            n_unshared.alias("n_private"),
            *jaccard.signature(col("shingles")),
        ),
        F.slice("shingles", 1, shared_prefix_length.cast("int")).alias("prefix"),
    )
    postings = prefixes.select("*", posexplode("prefix").alias("position", "shingle"))
    return postings.drop("prefix").withColumn(
        "position", col("position") + col("n_private")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Keep the pairs whose overlap, summed across fragments, meets the Jaccard threshold."""
    segments = segments.select(
        "node", "fragment", col("segment.shingle").alias("these")
    )
    return (
        pairs.join(segments, "node")
        .join(segments.toDF("other", "fragment", "those"), ["other", "fragment"])
        .groupBy("node", "other", "size", "other_size")
        .agg(F.sum(size(array_intersect("these", "those"))).alias("overlap"))
        .filter(jaccard.reached(col("overlap"), col("size"), col("other_size")))
        .select("node", "other")
    )


def _assign_document_groups(
    fingerprints: DataFrame, sets_with_root: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Assign each document a component id, marking the first document per component as kept."""
    sets_with_root = scratch.table(sets_with_root)
    canonical_docs = scratch.table(
        sets_with_root.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_by_set = sets_with_root.join(canonical_docs, "root").select(
        *_DIGEST, "leader"
    )
    current_doc = struct(*_KEY, "doc_id")
    canonical_doc = coalesce("leader", current_doc)
    return fingerprints.join(canonical_by_set, _DIGEST, "left").select(
        *_KEY,
        col("size").alias("n_shingles"),
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc == current_doc).alias("kept"),
    )

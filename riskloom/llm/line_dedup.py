"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words. With every set sorted by ascending token frequency, two sets
can only meet the threshold if they share one of their first few tokens (prefix filter), have enough
tokens remaining from that position (positional filter) and are of similar size (length filter).
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.

The filters use 64-bit word hashes, and candidate pairs are verified against the actual words.
No step runs Python on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.similarity import JaccardThreshold
from riskloom.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    has_word,
    let,
    split_lines,
    normalize_whitespace,
    unpack_row,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.rows import union_all

# Words are counted in 2 ** RARITY_BITS hash buckets, which bounds the size of the frequency table.
RARITY_BITS = 20

# A token in the short prefix of more lines than this indicates a cluster of near-duplicates.
_HOT_TOKEN_THRESHOLD = 16
_SIGNATURE_WORDS = 2
# The token join runs in multiple passes to limit peak disk usage.
_PASSES = 2


def dedup_lines(
    documents: DataFrame, threshold: float = 0.8, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove lines that match an earlier line and report the count in ``n_removed_lines``.

    Two lines match if the Jaccard similarity of their word sets is at least ``threshold``.
    Lines are ordered by ``doc_id`` (NULL last), then by line number within the document.
    Matching runs against the original input, so later matches of a removed line are also removed.
    ``rarity_bits`` only affects performance.

    Blank lines and NULL texts are preserved, and a document may end up empty. Rows with the same
    ID and text count as one document and get the same result; different texts with the same ID are
    ordered by hash. Lines and texts may be of any length. Other columns pass through, except that
    an existing ``n_removed_lines`` column is overwritten.
    """
    jaccard = JaccardThreshold(threshold, _SIGNATURE_WORDS)
    with ScratchDirectory(
        documents.sparkSession, "line-dedup", dictionaries=False
    ) as scratch:
        distinct_lines = scratch.table(_find_first_occurrences(documents))
        encode_token = _build_rarity_encoder(distinct_lines, rarity_bits)
        token_sets = scratch.table(
            _build_token_sets(distinct_lines, jaccard, encode_token)
        )
        hot_duplicates = _find_duplicate_lines(
            _find_hot_token_pairs(token_sets, jaccard, scratch),
            distinct_lines,
            jaccard,
            scratch,
        )
        pairs = _find_candidate_pairs(token_sets, hot_duplicates, jaccard, scratch)
        other_duplicates = _find_duplicate_lines(
            pairs, distinct_lines, jaccard, scratch
        )
        retained_lines = distinct_lines.join(
            hot_duplicates.union(other_duplicates), "line_id", "left_anti"
        ).select("place.*")
        line_numbers = retained_lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_list("number").alias("numbers")
        )
        line_numbers = materialize_shared(line_numbers, "kept-lines")
    return _rebuild_documents(documents, line_numbers)


def _find_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each distinct whitespace-normalized line with the position of its first occurrence."""

    def with_position(line: Column, line_number: Column) -> Column:
        position = struct(*DOCUMENT_KEY_COLUMNS, line_number.alias("number"))
        return struct(line.alias("line"), position.alias("place"))

    # Embed the key in the array. As a separate column, Spark would rehash the text for every line.
    keyed = documents.select(*document_key(), "text")
    return (
        keyed.select(inline(transform(split_lines(col("text")), with_position)))
        .filter(has_word(col("line")))
        .groupBy(normalize_whitespace(col("line")).alias("line"))
        .agg(F.min("place").alias("place"))
        .withColumn("line_id", monotonically_increasing_id())
    )


def _fields() -> Column:
    """Split a normalized line into words. Extra spaces produce empty strings."""
    return split("line", " ")


def _build_rarity_encoder(
    distinct_lines: DataFrame, bucket_bits: int
) -> Callable[[Column], Column]:
    """Return a function that encodes a word hash as a long token, larger for more frequent words.

    The high bits hold the log-scaled frequency of the word's hash bucket.
    """

    def get_bucket(word_hash: Column) -> Column:
        return shiftrightunsigned(word_hash, 64 - bucket_bits)

    occurrences = distinct_lines.select(explode(_fields()).alias("word"))
    counts = (
        occurrences.groupBy(get_bucket(xxhash64("word")).alias("slot"))
        .count()
        .toArrow()
    )
    frequency_levels = np.zeros(1 << bucket_bits, np.uint8)
    frequency_levels[counts["slot"].to_numpy()] = 2 * np.log2(
        counts["count"].to_numpy()
    )
    # CRC32 is Spark's cheapest byte-to-integer conversion. All 256 byte values have checksums with
    # distinct high bytes, so each level is stored as the byte whose checksum starts with it.
    level_codes = np.argsort([zlib.crc32(bytes([code])) for code in range(256)]).astype(
        np.uint8
    )
    # Each task deserializes its own copy. Binary costs a byte per bucket; an array costs an object.
    lookup_table = lit(level_codes[frequency_levels[1:]].tobytes())

    def encode_token(word_hash: Column) -> Column:
        # substring is 1-based and treats 0 as 1, so the first two buckets share a level.
        level_code = substring(lookup_table, get_bucket(word_hash).cast("int"), 1)
        level = shiftright(crc32(level_code), 24)
        return shiftleft(level, 32).bitwiseOR(word_hash.bitwiseAND(0xFFFFFFFF))

    return encode_token


def _build_token_sets(
    distinct_lines: DataFrame,
    jaccard: JaccardThreshold,
    encode_token: Callable[[Column], Column],
) -> DataFrame:
    """Compute each line's distinct word count, sorted prefix of rarest tokens, and signature."""
    hashes = array_distinct(transform(_fields(), lambda word: xxhash64(word)))
    hashed = distinct_lines.withColumn(
        "hashes", array_remove(hashes, xxhash64(lit("")))
    )
    size = F.size("hashes")
    tokens = sort_array(transform("hashes", encode_token))
    return hashed.select(
        *(
            "line_id",
            "place.doc_order",
            size.alias("size"),
            *jaccard.signature(col("hashes")),
        ),
        F.slice(tokens, 1, jaccard.prefix_length(size)).alias("prefix"),
    )


def _build_prefix_postings(
    token_sets: DataFrame, prefix_length: Column, *extra_columns: str
) -> DataFrame:
    """Explode the first ``prefix_length`` tokens of each set into one row per token."""
    prefix_tokens = posexplode(F.slice("prefix", 1, prefix_length)).alias(
        "position", "token"
    )
    return token_sets.select("line_id", *extra_columns, prefix_tokens)


def _find_hot_token_pairs(
    token_sets: DataFrame, jaccard: JaccardThreshold, scratch: ScratchDirectory
) -> DataFrame:
    """Pair lines that share a hot prefix token with the earliest line in that group.

    One match is enough to remove a line, so this resolves a near-duplicate cluster in linear time.
    """
    short_length = jaccard.short_prefix_length(col("size"))
    postings = _build_prefix_postings(
        token_sets, short_length, "doc_order", *jaccard.summary
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("members"), min_by("line_id", "doc_order").alias("line_id")
    )
    earliest_lines = token_stats.filter(col("members") > _HOT_TOKEN_THRESHOLD).join(
        token_sets.drop("prefix"), "line_id"
    )
    earliest_lines = scratch.table(earliest_lines).alias("other")
    pairs = LookupTable(earliest_lines, ["token"]).attach_to(postings.alias("one"))
    return _select_id_pairs(
        pairs.filter("one.line_id <> other.line_id").filter(jaccard.signatures_allow())
    )


def _find_candidate_pairs(
    token_sets: DataFrame,
    known_duplicates: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return all pairs that pass the filters, excluding pairs of two known duplicates.

    Between two unresolved lines, the larger set probes for the smaller, which only needs its short
    prefix indexed. Known duplicates never probe, so their full prefix is indexed.
    """
    duplicate_flags = LookupTable(
        known_duplicates.withColumn("settled", lit(True)), ["line_id"]
    )
    token_sets = duplicate_flags.attach_to(token_sets, "left").fillna(
        {"settled": False}
    )
    full_length = F.size("prefix")
    short_length = jaccard.short_prefix_length(col("size"))
    index_length = when(col("settled"), full_length).otherwise(short_length)
    probe_postings = _build_prefix_postings(
        token_sets.filter(~col("settled")), full_length, *jaccard.summary
    ).alias("one")
    index_postings = _build_prefix_postings(
        token_sets, index_length, *jaccard.summary, "settled"
    ).alias("other")
    is_smaller = (
        "other.size < one.size OR other.size = one.size AND other.line_id < one.line_id"
    )
    pairs = probe_postings.join(index_postings, "token").filter(
        f"other.settled OR {is_smaller}"
    )
    batches = (
        pairs.filter(f"pmod(token, {_PASSES}) = {pass_index}")
        for pass_index in range(_PASSES)
    )
    candidates = (
        scratch.table(_select_id_pairs(batch.filter(jaccard.filters_allow())))
        for batch in batches
    )
    return union_all(candidates).distinct()


def _select_id_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "one.line_id", col("other.line_id").alias("other_id")
    ).distinct()


def _find_duplicate_lines(
    pairs: DataFrame,
    distinct_lines: DataFrame,
    jaccard: JaccardThreshold,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the ID of the later line in each pair that meets the Jaccard threshold."""
    pairs = scratch.table(pairs)
    candidate_ids = pairs.select(
        explode(array("line_id", "other_id")).alias("line_id")
    ).distinct()
    candidate_lines = LookupTable(candidate_ids, ["line_id"]).restrict(distinct_lines)
    word_set = array_distinct(array_remove(_fields(), "")).alias("words")
    candidate_lines = scratch.table(
        candidate_lines.select("line_id", "place", word_set)
    )
    overlap = F.size(array_intersect("words", "other_words"))
    return scratch.table(
        pairs.join(candidate_lines, "line_id")
        .join(
            candidate_lines.toDF("other_id", "other_place", "other_words"), "other_id"
        )
        .filter(jaccard.reached(overlap, F.size("words"), F.size("other_words")))
        .selectExpr("if(place > other_place, line_id, other_id) AS line_id")
        .distinct()
    )


def _rebuild_documents(documents: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the lines listed in ``line_numbers``."""
    joined = pack_row(documents, *document_key()).join(
        line_numbers, list(DOCUMENT_KEY_COLUMNS), "left"
    )

    def rebuild_text(all_lines: Column) -> Column:
        blank_indices = transform(
            all_lines, lambda line, index: when(~has_word(line), index)
        )
        retained_indices = concat(
            coalesce("numbers", array()), array_compact(blank_indices)
        )
        return let(
            transform(sort_array(retained_indices), lambda index: all_lines[index]),
            lambda retained_lines: struct(
                array_join(retained_lines, "\n").alias("text"),
                (array_size(all_lines) - array_size(retained_lines))
                .cast("long")
                .alias("removed"),
            ),
        )

    result = inline(transform(array(split_lines(col("row.text"))), rebuild_text))
    rebuilt = joined.select("row", result)
    return unpack_row(
        rebuilt, text=col("text"), n_removed_lines=coalesce("removed", lit(0))
    )

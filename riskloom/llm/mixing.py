"""Weighted source mixing with shuffled, sharded output.

Each source's documents are hashed into blocks. Blocks are sampled in permuted order, epoch by
epoch, until the source's target is reached, which determines its block quota. A binary tree over
the shards splits these quotas by multivariate hypergeometric sampling, so each shard's composition
matches a global shuffle of all blocks. Shards get disjoint ranges of draws and shuffle locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.tasks import ddl_to_arrow_schema, ship_package
from riskloom.llm.text import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    text_or_empty,
    unpack_row,
    words,
)
from riskloom.runtime import collect_bounded, create_local_frame

Source = str | None

# NumPy's hypergeometric sampler needs under a billion items, so block size grows past this count.
_MAX_BLOCKS = 500_000_000
# Each epoch is split into 2 ** _STRETCH_BITS hash ranges to compute running totals in parallel.
_STRETCH_BITS = 10

_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, n_blocks long, n_epochs int"
_SHARES_SCHEMA = "shard long, source_no int, first long, count long"
_BLOCK_KEY = ["source_no", "block"]


@dataclass(frozen=True)
class MixSettings:
    """Settings for the output size, epoch limit, and block and shard sizes."""

    # Output size as a multiple of the corpus word count.
    total_share: float = 1.5
    max_epochs: int = 2
    block_words: int = 1 << 13
    shard_words: int = 1 << 20
    seed: int = 0
    # Targets are computed in driver memory, so exceeding this many sources raises an error.
    max_sources: int = 100_000


def assign_cyclic_weights(
    documents: DataFrame,
    pattern: Sequence[float],
    max_sources: int = MixSettings.max_sources,
) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources in code point order, NULL last."""
    rows = collect_bounded(
        documents.select(_source_column()).distinct(), max_sources, "sources"
    )
    return dict(zip(_sort_sources(source for (source,) in rows), cycle(pattern)))


def compute_word_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], settings: MixSettings
) -> dict[Source, Fraction]:
    """Compute each source's target word count, redistributing any shortfall to the others."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(settings.total_share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(settings.max_epochs * sizes[source]))
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def compute_shard_allocation(
    quotas: Sequence[int], shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's starting draw offset and draw count for each source.

    Each tree node is seeded by its shard range, so all shards below it compute the same split.
    """
    counts = np.array(quotas, np.int64)
    total = sum(quotas)
    offsets = np.zeros_like(counts)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``draws`` to every row.

    Each draw holds an ``epoch``, a ``shard`` and the number of ``words`` sampled. Draws cover whole
    documents, except for one per source that is truncated to meet the target to the nearest word.

    NULL is treated as a regular source, and sources without a weight are not sampled. NULL or empty
    texts have size 0 and are never sampled. Duplicate rows and rows with NULL IDs each count as a
    document. The result depends only on the rows and the settings. Input columns with the same name
    as an output column are overwritten.
    """
    spark = documents.sparkSession
    word_count = F.size(words(text_or_empty())).cast("long")
    sized_documents = pack_row(
        documents, *document_key(), _source_column(), word_count.alias("size")
    )
    with ScratchDirectory(spark, "mixing") as scratch:
        sizes = scratch.table(sized_documents.drop("row"))
        plan = _build_source_plan(sizes, weights, settings)
        sampled_blocks = scratch.table(
            _sample_blocks(_assign_blocks(sizes, plan, settings), settings)
        )
        sharded_draws = sampled_blocks.join(
            _assign_draws_to_shards(spark, sampled_blocks, settings),
            ["source_no", "draw"],
        )
        draws = sort_array(collect_list(struct("epoch", "shard", "room"))).alias(
            "draws"
        )
        block_draws = materialize_shared(
            sharded_draws.groupBy(_BLOCK_KEY).agg(draws), "mix-plan"
        )

    def with_word_count(draw: Column) -> Column:
        sampled_words = least("size", draw.room - col("before"))
        return draw.withField("words", sampled_words).dropFields("room")

    with_draws = _assign_blocks(sized_documents, plan, settings).join(
        block_draws, _BLOCK_KEY, "left"
    )
    with_draws = with_draws.withColumn(
        "before", _exclusive_running_sum("size", _BLOCK_KEY, ["lot"])
    )
    draws = F.filter(transform("draws", with_word_count), lambda draw: draw.words > 0)
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(with_draws, **size_columns, draws=coalesce(draws, array()))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return one row per draw with its ``shard`` and ``epoch``, shuffled within each shard.

    Documents are never split. One that ``plan_mix`` truncates is included in full if at least half
    of its words were sampled.
    """
    planned = plan_mix(
        pack_row(documents, "doc_id", "text", "source"), weights, settings
    )
    samples = planned.select("row", "size", *document_key(), inline("draws"))
    sort_key = xxhash64(lit(settings.seed), "epoch", *DOCUMENT_KEY_COLUMNS)
    shards = samples.filter("2 * words >= size").repartition("shard")
    shuffled = shards.sortWithinPartitions("shard", sort_key)
    return unpack_row(shuffled, shard=col("shard"), epoch=col("epoch"))


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _sort_sources(sources: Iterable[Source]) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source))


def _exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def _build_source_plan(
    sizes: DataFrame, weights: Mapping[Source, float], settings: MixSettings
) -> DataFrame:
    """Build the sampling plan with one row per source. At most ``max_sources`` are allowed."""
    totals = sizes.groupBy("source").sum("size")
    totals = dict(collect_bounded(totals, settings.max_sources, "sources"))
    targets = compute_word_targets(totals, weights, settings)
    block_words = max(settings.block_words, sum(targets.values()) // _MAX_BLOCKS)

    def build_row(source_no: int, source: Source) -> tuple:
        size, target = totals[source], targets[source]
        n_epochs = max(1, math.ceil(target / max(size, 1)))
        return source, source_no, size, float(target), size // block_words + 1, n_epochs

    rows = [
        build_row(*indexed_source)
        for indexed_source in enumerate(_sort_sources(totals))
    ]
    return create_local_frame(sizes.sparkSession, rows, _PLAN_SCHEMA)


def _assign_blocks(
    documents: DataFrame, plan: DataFrame, settings: MixSettings
) -> DataFrame:
    """Join documents to their source's plan and add a block and an in-block sort key (``lot``)."""
    plan = broadcast(plan.withColumnRenamed("source", "planned"))
    document_hash = xxhash64(lit(settings.seed), *DOCUMENT_KEY_COLUMNS)
    with_plan = documents.join(plan, col("source").eqNullSafe(col("planned")))
    return with_plan.withColumns(
        {"lot": document_hash, "block": pmod(document_hash, "n_blocks")}
    )


def _sample_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's draws, numbered from 0, with the remaining word budget (``room``)."""
    blocks = (
        documents.groupBy(*_BLOCK_KEY, "target", "n_epochs")
        .agg(F.sum("size").alias("words"), lit(1).alias("blocks"))
        .withColumn("epoch", explode(sequence(lit(1), "n_epochs")))
        .withColumn("lot", xxhash64(lit(settings.seed), "epoch", *_BLOCK_KEY))
        .withColumn("stretch", shiftright("lot", 64 - _STRETCH_BITS))
    )
    range_key = ["source_no", "epoch", "stretch"]
    count_columns = ("words", "blocks")
    range_totals = blocks.groupBy(range_key).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    range_offsets = {
        f"{name}_before": _exclusive_running_sum(name, range_key[:1], range_key[1:])
        for name in count_columns
    }
    words_before, blocks_before = (
        col(f"{name}_before")
        + _exclusive_running_sum(name, range_key, ["lot", "block"])
        for name in count_columns
    )
    remaining_words = F.round("target").cast("long") - words_before
    return (
        blocks.join(
            range_totals.withColumns(range_offsets).drop(*count_columns), range_key
        )
        .select(
            *_BLOCK_KEY,
            "epoch",
            blocks_before.alias("draw"),
            remaining_words.alias("room"),
        )
        .filter("room > 0")
    )


def _assign_draws_to_shards(
    spark: SparkSession, sampled_blocks: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign every draw to a shard. Each shard traverses the tree to compute its own allocation."""
    ship_package(spark)
    totals = sorted(
        sampled_blocks.groupBy("source_no").agg(count("*"), F.max("room")).collect()
    )
    sources, quotas, targets = ([row[column] for row in totals] for column in range(3))
    n_shards = math.ceil(sum(targets) / settings.shard_words)
    arrow_schema = ddl_to_arrow_schema(_SHARES_SCHEMA)

    def compute_allocations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            allocation = compute_shard_allocation(
                quotas, shard, n_shards, settings.seed
            )
            yield pa.record_batch(
                [[shard] * len(sources), sources, *allocation], schema=arrow_schema
            )

    allocations = (
        spark.range(n_shards)
        .mapInArrow(compute_allocations, _SHARES_SCHEMA)
        .filter("count > 0")
    )
    draws = "explode(sequence(first, first + count - 1)) AS draw"
    return allocations.selectExpr("shard", "source_no", draws)

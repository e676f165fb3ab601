"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns and keep ``n_chars`` in sync with the text.
See each stage's underlying operator for how NULLs, duplicates and empty texts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.mixing import assign_cyclic_weights, mix_sources
from riskloom.llm.quality import keep_clean_documents
from riskloom.llm.queries import (
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    read_corpus_table,
    resolve_tokenizer_path,
)
from riskloom.llm.scratch import materialize
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.text import pack_row, has_word, unpack_row
from riskloom.runtime import new_temp_path
from riskloom.sources.files import join_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with NULL text."""
    return _recompute_char_count(keep_clean_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that this leaves without words."""
    deduped_df = dedup_lines(pack_row(docs, "doc_id", "text"))
    deduped_df = deduped_df.filter(
        (col("n_removed_lines") == 0) | has_word(col("text"))
    )
    return _recompute_char_count(unpack_row(deduped_df, text=col("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return unpack_row(mix_sources(pack_row(docs, "doc_id", "text", "source"), weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with sampled SentencePiece ids, validated by round-trip decoding."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each to a new Parquet directory."""
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), join_path(output_dir, name))
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )

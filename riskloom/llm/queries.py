"""Queries that run each corpus operator on a table in a data directory, with one row per item."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from riskloom.llm.embedding_dedup import find_near_duplicate_vectors
from riskloom.llm.fixity import audit_replicas, write_merkle_trees
from riskloom.llm.jaccard_join import find_near_duplicate_groups
from riskloom.llm.language_id import identify_languages, learn_profiles
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.mixing import assign_cyclic_weights, plan_mix
from riskloom.llm.quality import LINE_RULES, assess_quality
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.suffix_dedup import remove_repeated_passages
from riskloom.llm.token_store import read_token_store, write_token_store
from riskloom.llm.warc import read_archives
from riskloom.runtime import new_temp_path
from riskloom.sources.files import join_path

SOURCE_WEIGHTS = (3, 1, 2)
END_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, line removal counts, and whether it is kept."""
    return assess_quality(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "lost_chars",
            *(f"n_{rule}_lines" for rule in LINE_RULES),
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with near-duplicates of earlier lines removed, and the number removed."""
    return dedup_lines(_read_texts(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed repeats (100+ bytes) and the SHA-256 of its retained bytes."""
    return remove_repeated_passages(
        _read_texts(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.length) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a mix 1.5 times the corpus size."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "aggregate(draws, 0L, (total, draw) -> total + draw.words) AS taken",
        "source",
        "draws.shard AS shards",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of them from profile training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        documents, learn_profiles(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_store_index(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token IDs and read back each document's location in the token store."""
    path = path or new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    write_token_store(_read_texts(spark, data_dir), path, tokenizer_path, END_ID)
    return read_token_store(spark, path, with_ids=False)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), width=4, threshold=0.85
    ).drop("text")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes losslessly."""
    model_file = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = encode_pieces(_read_texts(spark, data_dir), model_file)
    n_pieces = "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces"
    return encoded.selectExpr("doc_id", "piece_ids", n_pieces, "lossless")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches (cosine similarity >= 0.95), group, and whether it is kept."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return find_near_duplicate_vectors(embeddings, threshold=0.95).drop("embedding")


def fixity_report(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Report record-level differences between replica directories of WARC files."""
    tree_paths = {
        replica_dir: new_temp_path(spark, "merkle") for replica_dir in replicas
    }
    for replica_dir, path in tree_paths.items():
        write_merkle_trees(read_archives(spark, replica_dir), path)
    return audit_replicas(spark, tree_paths)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")

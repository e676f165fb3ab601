"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.runtime import create_local_frame

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "  Two\twords \n",
    "naïve CAFÉ no-break 日本語 😀 \x00 ▁ ﬁ\r\nend",
    "<|endoftext|> a\n <|endoftext|> <s> it's   'll 12 é  é  x",
)

# The operators' internal column names, including a case variant, and a name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc_order",
    "Doc_Hash",
    "node",
    "key",
    "block",
    "marks",
    "base",
    "a. `c`",
)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_docs_frame(spark, enumerate(texts))


def create_docs_frame(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return create_local_frame(
        spark, rows, f"doc_id long, text string{extra_columns}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a sentinel column for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_names``."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def conflicting_columns_preserved(rows: Iterable) -> bool:
    """Return whether the default columns added by ``with_conflicting_columns`` are unchanged."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a single line of random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

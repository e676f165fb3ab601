"""Language identification using rank-order n-gram profiles.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994. A profile lists the most frequent
n-grams of one to three characters in descending frequency, with ties broken by code point. N-grams
are extracted from lowercased words padded with a space on each side. Any character other than a
letter or combining mark is a word separator.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from riskloom.llm.ragged import changes, concat_ranges, runs
from riskloom.llm.tasks import map_slices, sliced_udf
from riskloom.llm.text import text_or_empty
from riskloom.runtime import collect_bounded

UNDETERMINED = "und"
PROFILE_SIZE = 400

_SLICE_BYTES = 1 << 18
# Texts longer than a slice are processed in windows to keep working memory bounded.
_WINDOW_CHARS = 2 * _SLICE_BYTES
_CODE_POINT_BITS = 21
# Reserved symbols for padding and word separators, which precede the letters in a slice's alphabet.
_NOTHING, _GAP = 0, 1

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    documents: DataFrame, profile_size: int = PROFILE_SIZE, max_languages: int = 2000
) -> Profiles:
    """Build an n-gram profile for each ``lang`` from all of its texts, including duplicate rows.

    Rows with a NULL ``lang`` or no letters are ignored, and empty input yields no profiles.
    Profiles are collected to the driver, so exceeding ``max_languages`` raises an error.
    """

    def count_batch_ngrams(batch: pa.RecordBatch) -> list:
        languages = batch["lang"].dictionary_encode()
        language_ids, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        return [languages.dictionary.take(language_ids), ngrams, counts]

    labelled_df = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    profiles = (
        map_slices(
            labelled_df,
            count_batch_ngrams,
            "lang string, gram long, count long",
            _SLICE_BYTES,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .filter(col("rank") <= profile_size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram"))).gram)
    )
    rows = collect_bounded(profiles, max_languages, "languages")
    return {language: list(map(_unpack_ngram, ngrams)) for language, ngrams in rows}


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict each row's language from the nearest profile, adding ``lang_pred`` and ``score``.

    The out-of-place distance sums the rank differences of the text's n-grams. An n-gram missing
    from a language's profile is penalized by the length of the longest profile. ``score`` is
    1 - distance / maximum possible distance. Ties are broken by language name.

    Texts that are NULL or contain no letters get ``und`` and a score of 0, as do all texts if there
    are no profiles. Each row is classified independently on its full text. Existing columns with
    the output names are overwritten.
    """
    schema = "lang_pred string, score double"
    predict = sliced_udf(
        documents.sparkSession, _LanguageClassifier(profiles), schema, _SLICE_BYTES
    )
    result = predict(text_or_empty().cast("binary"))
    return documents.withColumns({"lang_pred": result.lang_pred, "score": result.score})


class _LanguageClassifier:
    """Classifier backed by a language-by-n-gram rank matrix, with -1 for missing n-grams."""

    def __init__(self, profiles: Profiles) -> None:
        self._languages = sorted(profiles)
        self._size = max(map(len, profiles.values()), default=0)
        packed_profiles = [
            list(map(_pack_ngram, profiles[language])) for language in self._languages
        ]
        # Add a sentinel larger than any n-gram so that searchsorted always returns a valid index.
        self._grams = np.array(sorted({2**63 - 1}.union(*packed_profiles)))
        self._ranks = np.full((len(packed_profiles), len(self._grams)), -1, np.int32)
        for ranks, ngrams in zip(self._ranks, packed_profiles):
            ranks[self._grams.searchsorted(ngrams)] = np.arange(len(ngrams))

    def __call__(self, texts: pa.Array) -> pa.Array:
        row_ids, ngrams, text_ranks = _build_text_profiles(texts, self._size)
        columns = self._grams.searchsorted(ngrams)
        columns[self._grams[columns] != ngrams] = -1
        max_distances = self._size * np.bincount(row_ids, minlength=len(texts))
        predictions = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.full(len(texts), -1.0)
        for language, ranks in zip(self._languages, self._ranks):
            language_ranks = ranks[columns]
            distances = np.where(
                language_ranks < 0, self._size, abs(language_ranks - text_ranks)
            )
            scores = 1 - np.bincount(row_ids, distances, len(texts)) / np.maximum(
                max_distances, 1
            )
            is_better = (scores > best_scores) & (max_distances > 0)
            predictions[is_better], best_scores[is_better] = language, scores[is_better]
        results = [pa.array(predictions, pa.string()), np.maximum(best_scores, 0)]
        return pa.StructArray.from_arrays(results, ["lang_pred", "score"])


def _build_text_profiles(
    texts: pa.Array, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, n-gram and rank of every entry in each text's profile."""
    row_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_ids << 32) - counts, kind="stable")
    ranks = concat_ranges(0, runs(row_ids)[1])
    in_profile = ranks < profile_size
    return row_ids[in_profile], ngrams[order[in_profile]], ranks[in_profile]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of group ids, packed n-grams and counts, sorted by group and then n-gram."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    padded = [text if any(map(str.isalpha, text)) else "  " for text in padded]
    text = "".join(padded)
    end_offsets = np.cumsum(list(map(len, padded)))
    total_counts = np.empty((3, 0), np.int64)
    for start in range(0, len(text), _WINDOW_CHARS):
        window = text[start : start + _WINDOW_CHARS]
        lookahead = text[start + _WINDOW_CHARS : start + _WINDOW_CHARS + 2].ljust(2)
        lengths = np.diff(np.clip(end_offsets - start, 0, len(window)), prepend=0)
        window_counts = _count_window_ngrams(window + lookahead, group_ids, lengths)
        total_counts = (
            _merge_ngram_counts(total_counts, window_counts) if start else window_counts
        )
    return tuple(total_counts)


def _merge_ngram_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = np.hstack([left, right])
    group_ids, ngrams, counts = combined[:, np.lexsort(combined[1::-1])]
    starts = np.flatnonzero(changes(group_ids) | changes(ngrams))
    return np.stack(
        [group_ids[starts], ngrams[starts], np.add.reduceat(counts, starts)]
    )


def _count_window_ngrams(
    window: str, group_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count one window's n-grams for ``_count_ngrams``. The last two characters are lookahead."""
    symbols, alphabet = _encode_characters(window)
    base = len(alphabet)
    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    unigrams = (
        np.repeat(group_ids.astype(np.int64) * base**3, lengths) + first * base**2
    )
    bigrams = unigrams + second * base
    first_in_word = first != _GAP
    second_in_word = second != _GAP
    ngram_keys = (
        unigrams[first_in_word],
        bigrams[first_in_word | second_in_word],
        (bigrams + third)[second_in_word],
    )
    keys = np.sort(np.concatenate(ngram_keys))

    starts, counts = runs(keys)
    keys, ngrams = keys[starts], 0
    for position in range(3):
        quotient = keys // base
        keys, ngrams = (
            quotient,
            ngrams | alphabet[keys - quotient * base] << position * _CODE_POINT_BITS,
        )
    return np.stack([keys, ngrams, counts])


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the normalized text, returning indices and a sorted code point alphabet."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    normalized = [
        ord(_normalize_character(chr(code_point))) for code_point in unique_code_points
    ]
    alphabet = np.array(sorted({_NOTHING, ord(" "), *normalized}))
    lookup[unique_code_points] = alphabet.searchsorted(normalized)
    return lookup[code_points], alphabet


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _pack_ngram(gram: str) -> int:
    return sum(ord(char) << (2 - i) * _CODE_POINT_BITS for i, char in enumerate(gram))


def _unpack_ngram(gram: int) -> str:
    code_points = (
        gram >> i * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1 for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)

"""Test rank-order language profiles against a pure-Python reference and on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import regex

from riskloom.llm.language_id import identify_languages, learn_profiles
from riskloom.llm.queries import language_predictions, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    corpus,
    create_docs_frame,
    with_conflicting_columns,
)
from tests.support import assert_rows

PROFILE_SIZE = 40
TRAINING_TEXTS = {
    "en": "The weather is fine, and they think that the other thing is worth the wait.",
    "de": "Über die Brücke gehen schöne Mädchen, und nicht einer schaut zurück.",
    "ru": "Съешь ещё этих мягких французских булок, да выпей же чаю.",
}


def build_ngram_profile(text: str | None) -> list[str]:
    padded = [
        f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:PROFILE_SIZE]


def predict(text: str | None, profiles: dict[str, list[str]]) -> tuple[str, float]:
    if not (ngrams := build_ngram_profile(text)):
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else PROFILE_SIZE
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return language, 1 - distance / (PROFILE_SIZE * len(ngrams))


def test_profiles_and_scores_match_python_reference(spark):
    training_texts = TRAINING_TEXTS | {"twin": TRAINING_TEXTS["en"]}
    rows = [(None, text, lang) for lang, text in training_texts.items()] * 2
    rows += [(1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")]
    profiles = learn_profiles(
        with_conflicting_columns(create_docs_frame(spark, rows, ", lang string")),
        PROFILE_SIZE,
    )
    assert profiles == {
        lang: build_ngram_profile(text) for lang, text in training_texts.items()
    }

    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3!",
        "THE THING",
        "schön",
        "чаю",
        "The " + "булок ещё " * 100_000,
    ]
    documents = create_docs_frame(spark, [(None, text) for text in texts * 2])
    predictions = identify_languages(
        with_conflicting_columns(documents, "score"), profiles
    ).collect()
    assert conflicting_columns_preserved(predictions)
    expected = [(text, *predict(text, profiles)) for text in texts] * 2
    assert_rows([(row.text, row.lang_pred, row.score) for row in predictions], expected)


def test_language_is_undetermined_without_profiles_or_letters(spark):
    assert learn_profiles(create_docs_frame(spark, [], ", lang string")) == {}
    assert_rows(
        identify_languages(corpus(spark, ["word"]), {}), [(0, "word", "und", 0.0)]
    )
    assert (
        identify_languages(corpus(spark, ["́"]), {"en": ["e"]}).first().lang_pred
        == "und"
    )
    assert identify_languages(corpus(spark, []), {"en": ["e"]}).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir).select("doc_id", "lang")
    rows = language_predictions(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98

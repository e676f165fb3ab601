"""Quality filters that drop low-quality lines, then documents that lose too much text.

All rules are row-level expressions, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.text import (
    pack_row,
    has_word,
    let,
    split_lines,
    text_or_empty,
    unpack_row,
    words,
)

SYMBOL = r"[#*$%&|<>]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Terminal punctuation in several scripts, optionally followed by closing quotes or brackets.
_SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]」]*\s*$"""
_REPEATED_PUNCTUATION = r"[!?#*$%&<>]{2,}"
_MENU_SEPARATOR = r"[|>›•·]"

# Common navigation labels and boilerplate phrases on web pages.
_MENU_ITEMS = (
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "back to top",
    "read more",
    "next",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # Shorter lines without terminal punctuation are treated as headings or captions.
    min_unfinished_chars: int = 60
    # Longer lines are treated as content even if they contain a boilerplate phrase.
    max_notice_chars: int = 250
    max_mark_runs_per_word: float = 0.25
    max_separators_per_word: float = 0.2
    max_lost_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag to every row.

    ``clean_text`` excludes lines that fail a rule; ``n_navigation_lines``, ``n_boilerplate_lines``
    and ``n_punctuation_lines`` count them by first failed rule, and ``lost_chars`` counts removed
    characters. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    describe the original text. ``base_failed`` flags texts that are too short or too repetitive.
    ``kept`` flags texts that pass those checks and do not lose too many characters.

    Rows, including duplicates, are evaluated independently, and only ``text`` is read. NULL text
    counts as empty and therefore too short. Blank lines are preserved. Runtime is O(n log n) in
    text length. Input columns with the same name as an output column are overwritten.
    """
    text = text_or_empty()
    metrics = struct(
        _compute_base_metrics(text, rules).alias("base"), _clean_lines(text, rules)
    )
    # Use a generator so the metrics are computed once, however many columns and filters use them.
    with_metrics = pack_row(documents, inline(array(metrics)).alias("base", "cleaning"))
    base, cleaning = col("base"), col("cleaning")
    base_failed = (base.n_words < rules.min_words) | (
        100 * base.n_repeat_words > rules.max_repeat_percent * base.n_words
    )
    lost_chars = cleaning.n_chars - length(cleaning.clean_text)
    return unpack_row(
        with_metrics,
        **{name: base[name] for name in with_metrics.schema["base"].dataType.names},
        **{f"n_{rule}_lines": cleaning[rule] for rule in LINE_RULES},
        clean_text=cleaning.clean_text,
        lost_chars=lost_chars,
        base_failed=base_failed,
        kept=~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * cleaning.n_chars),
    )


def keep_clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass ``assess_quality``, with their original columns and cleaned text."""
    assessed = assess_quality(pack_row(documents, col("text")), rules)
    return unpack_row(assessed.filter("kept"), text=col("clean_text"))


def find_first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_RULES`` that the line fails, or NULL if it is valid or blank."""

    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        n_matches = regexp_count(line, lit(pattern))
        return (n_matches > 1) & (n_matches > max_per_word * size(words(line)))

    is_short = length(line) < rules.min_unfinished_chars
    is_menu_item = is_short & line.rlike(rf"(?i)^\W*+(?:{'|'.join(_MENU_ITEMS)})\W*$")
    is_boilerplate = (length(line) <= rules.max_notice_chars) & let(
        lower(line), _has_boilerplate
    )
    is_fragment = is_short & ~line.rlike(_SENTENCE_END)
    return (
        when(~has_word(line), lit(None))
        .when(
            is_menu_item
            | exceeds_density(_MENU_SEPARATOR, rules.max_separators_per_word),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(
            is_fragment
            | exceeds_density(_REPEATED_PUNCTUATION, rules.max_mark_runs_per_word),
            "punctuation",
        )
    )


def _has_boilerplate(line: Column) -> Column:
    return reduce(or_, (line.contains(phrase) for phrase in _BOILERPLATE_PHRASES))


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    """Return a struct of the original length, the cleaned text and failed line counts per rule."""

    def summarize(labeled_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return _count(
                F.filter(labeled_lines, lambda line: line.rule == rule)
            ).alias(rule)

        valid_lines = F.filter(labeled_lines, lambda line: line.rule.isNull())
        return struct(
            length(text).cast("long").alias("n_chars"),
            array_join(valid_lines.text, "\n").alias("clean_text"),
            *map(count_failures, LINE_RULES),
        )

    def label_line(line: Column) -> Column:
        return struct(
            line.alias("text"), find_first_failed_rule(line, rules).alias("rule")
        )

    return let(transform(split_lines(text), label_line), summarize)


def _compute_base_metrics(text: Column, rules: QualityRules) -> Column:
    n_dup_lines = let(
        F.filter(split_lines(text), has_word),
        lambda lines: _count(lines) - _count(array_distinct(lines)),
    )
    return let(
        words(text),
        lambda tokens: struct(
            _count(tokens).alias("n_words"),
            length(concat_ws("", tokens)).cast("long").alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            _count_repeated_words(tokens, rules.repeat_window).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the words covered by n-grams of length ``width`` that occur more than once."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(" ", *(tokens[start + offset] for offset in range(width)))

    def find_duplicate_starts(entries: Column) -> Column:
        """Return the sorted start positions of (key, start) entries with a duplicate key."""

        def filter_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                return entry.key.isin(
                    *(get(sorted_entries, index + offset).key for offset in (-1, 1))
                )

            return sort_array(F.filter(sorted_entries, is_duplicate).start)

        return let(sort_array(entries), filter_duplicates)

    def make_entry(key: Column, start: Column) -> Column:
        return struct(key.alias("key"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(width)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        """Find candidates by hash, then build and compare the n-gram text for those only."""
        all_unique = size(array_distinct(hashes)) == size(hashes)
        candidate_starts = find_duplicate_starts(transform(hashes, make_entry))
        candidate_ngrams = transform(
            candidate_starts, lambda start: make_entry(get_ngram(start), start)
        )
        return when(all_unique, 0).otherwise(
            let(find_duplicate_starts(candidate_ngrams), count_covered_words)
        )

    n_repeated = let(_hash_windows(tokens, width), count_from_hashes)
    return when(size(tokens) > width, n_repeated).otherwise(0).cast("long")


def _hash_windows(tokens: Column, width: int) -> Column:
    """Hash each sliding window by recursively combining the hashes of two half-width windows."""
    if width == 1:
        return transform(tokens, lambda word: xxhash64(word))
    step = width // 2
    return let(
        _hash_windows(tokens, width - step),
        lambda half_hashes: zip_with(
            F.slice(half_hashes, 1, size(half_hashes) - step),
            F.slice(half_hashes, 1 + step, size(half_hashes)),
            lambda left, right: left.bitwiseXOR(shiftleft(right, step)),
        ),
    )


def _count(items: Column) -> Column:
    return size(items).cast("long")

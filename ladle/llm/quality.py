"""Quality filtering by weak supervision, using only built-in Spark functions.

Each labeling rule votes "good" or "bad", or abstains, based on a document's statistics. No labels
are needed: expectation-maximisation estimates each rule's accuracy from the agreement between
rules (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016). A document is then
classified by its posterior probability of being good, so one unreliable rule cannot reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ladle.llm.corpus import evaluate_once, store, text_or_empty, expand_struct

REPEAT_WINDOW = 5
_WHITESPACE_CLASS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL conditions for voting "bad" or "good". ``bad`` takes precedence."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good, or 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("few_letters", bad="n_letters < 0.85 * word_chars"),
    LabelingRule("shouting", bad="n_capitals > 0.5 * n_letters"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    LabelingRule("small_vocabulary", bad="n_distinct_words < 0.6 * pow(n_words, 0.8)"),
    LabelingRule(
        "ordinary_words",
        bad="n_ordinary_words < 0.6 * n_words",
        good="n_ordinary_words > 0.8 * n_words",
    ),
    LabelingRule(
        "sentences",
        bad="n_words >= 30 AND n_words NOT BETWEEN 2 * n_sentences AND 80 * n_sentences",
        good="n_sentences > 0 AND n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it votes."""

    good_share: float
    accuracies: dict[LabelingRule, float]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its statistics."""
        evidence = [
            rule.vote() * _logit(accuracy) for rule, accuracy in self.accuracies.items()
        ]
        return 1 / (1 + exp(-sum(evidence, lit(_logit(self.good_share)))))

    def judge(self, doc_stats: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``base_failed``, ``quality`` (the posterior) and ``kept``.

        A text is always rejected if it has fewer than ten words (including null or empty texts)
        or if over 20% of its words are in repeated phrases. Any other text is kept if its
        ``quality`` is at least ``threshold``.
        """
        failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        scored = doc_stats.withColumns(
            {"base_failed": failed, "quality": self.probability()}
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= threshold)
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Replace each document's text with its statistics and verdict, reading the texts only once."""
    doc_stats = store(add_quality_statistics(docs).drop("text"))
    return fit_label_model(doc_stats, rules).judge(doc_stats, threshold)


def add_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics used by the labeling rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any 5-gram repeated within the text. All are 0 for a null or empty text.
    """
    text = text_or_empty()
    words = array_remove(split(text, f"[{_WHITESPACE_CLASS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CLASS}]")
    )
    # Collapse each run of lowercase or caseless letters to "a" to shorten the later regex scans.
    text_shape = regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a")
    docs = expand_struct(docs, evaluate_once(words, _word_statistics))
    docs = expand_struct(docs, evaluate_once(lines, _line_statistics))
    return expand_struct(
        docs,
        evaluate_once(text_shape, lambda shape: _character_statistics(text, shape)),
    )


def fit_label_model(
    doc_stats: DataFrame, rules: Sequence[LabelingRule] = RULES, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in ``doc_stats``.

    Only the document count per vote pattern is needed, so at most ``3 ** len(rules)`` rows are
    collected to the driver. Every estimate is smoothed with a prior of eight successes in ten
    pseudo-observations, and accuracies are clamped to at least 0.5 (chance level).
    """
    vote_vector = array(*(rule.vote() for rule in rules)).alias("votes")
    patterns = sorted(doc_stats.groupBy(vote_vector).count().collect())
    votes = np.array([row["votes"] for row in patterns], float).reshape(
        len(patterns), len(rules)
    )
    counts = np.array([row["count"] for row in patterns], float)

    prior = 0.8
    accuracies = np.full(len(rules), 0.8)
    delta = math.inf
    while delta > tolerance:
        posterior = 1 / (1 + np.exp(-_logit(prior) - votes @ _logit(accuracies)))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        new_accuracies = np.maximum(
            (n_correct + 8) / (counts @ np.abs(votes) + 10), 0.5
        )
        new_prior = (counts @ posterior + 8) / (counts.sum() + 10)
        delta = np.abs(new_accuracies - accuracies).max(initial=abs(new_prior - prior))
        prior, accuracies = new_prior, new_accuracies
    return LabelModel(float(prior), dict(zip(rules, accuracies.tolist())))


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))


def _counts_struct(**values: Column) -> Column:
    return struct(*(value.cast("long").alias(name) for name, value in values.items()))


def _word_statistics(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    windows = transform(
        start_words,
        lambda _, index: array_join(F.slice(words, index + 1, REPEAT_WINDOW), " "),
    )
    return _counts_struct(
        n_words=size(words),
        n_distinct_words=size(array_distinct(words)),
        n_repeat_words=evaluate_once(windows, _count_words_in_repeated_windows),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def clip_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(transform(starts, clip_length), lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda x, i: struct(x.alias("window"), i.alias("start"))
    )
    n_covered = evaluate_once(
        evaluate_once(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_covered)


def _line_statistics(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return _counts_struct(n_lines=size(lines), n_dup_lines=n_duplicates)


def _character_statistics(text: Column, text_shape: Column) -> Column:
    def count_matches(column: Column, pattern: str) -> Column:
        return size(regexp_extract_all(column, lit(pattern), 0))

    def compute_statistics(non_whitespace: Column) -> Column:
        word_chars = length(text) - length(text_shape) + length(non_whitespace)
        word = r"\p{P}?(?:\p{Lu}a?|a)(?:['’-]a)?\p{P}{0,2}"
        ordinary_word = f"(?<![^{_WHITESPACE_CLASS}]){word}(?![^{_WHITESPACE_CLASS}])"
        sentence_end = rf"a[.!?][\"'”’)]?(?:[{_WHITESPACE_CLASS}]++\p{{P}}?\p{{Lu}}|[{_WHITESPACE_CLASS}]*+\z)"
        return _counts_struct(
            word_chars=word_chars,
            n_symbols=count_matches(non_whitespace, "[#*$%&|<>]"),
            n_letters=word_chars - count_matches(non_whitespace, r"\P{L}"),
            n_capitals=count_matches(non_whitespace, r"\p{Lu}"),
            n_ordinary_words=count_matches(text_shape, ordinary_word),
            n_sentences=count_matches(text_shape, sentence_end),
        )

    return evaluate_once(
        regexp_replace(text_shape, f"[{_WHITESPACE_CLASS}]+", ""), compute_statistics
    )

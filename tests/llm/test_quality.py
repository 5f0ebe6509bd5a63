import random
from collections import Counter

import numpy as np
import pytest

from ladle.llm import jobs
from ladle.llm.corpus import read_table
from ladle.llm.quality import LabelingRule, assess_quality, fit_label_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    create_df,
    generate_words,
    generate_prose,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def statistics(text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "b\n", "\n", "<é> ", "\r", "A\t"]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    result_df = assess_quality(create_df(spark, enumerate(texts)))
    assert collect_by_doc_id(result_df, *STATISTICS) == dict(
        enumerate(map(statistics, texts))
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((30_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = create_df(spark, votes.tolist(), "a int, b int, c int, d int")
    model = fit_label_model(
        votes_df, [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_text_but_keeps_prose_that_fails_one_rule(spark):
    rng = random.Random(1)
    high_quality = [generate_prose(rng, rng.randint(20, 300)) for _ in range(150)]
    high_quality.append(generate_prose(rng, 300) + "\nYes.\nNo.\nYes.\nYes.")
    low_quality = [
        separator.join(generate_words(rng, 80))
        for separator in (" | ", "### ")
        for _ in range(8)
    ]
    low_quality += ["!! ".join(generate_words(rng, 80)).upper() for _ in range(8)]
    predictions = collect_by_doc_id(
        assess_quality(create_df(spark, enumerate(high_quality + low_quality))), "kept"
    )
    assert [predictions[n] for n in sorted(predictions)] == [True] * len(
        high_quality
    ) + [False] * len(low_quality)


def test_keeps_all_documents_in_prose_only_corpus(spark):
    rng = random.Random(2)
    rows = [(n, generate_prose(rng, rng.randint(10, 200))) for n in range(100)]
    assert all(
        collect_by_doc_id(assess_quality(create_df(spark, rows)), "kept").values()
    )


def test_job_predictions_match_unseen_labels(spark, sample_dir, sample_documents):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert collect_by_doc_id(result_df, *STATISTICS) == {
        n: statistics(text) for n, text in sample_documents
    }
    labels = collect_by_doc_id(read_table(spark, sample_dir, "labels"), "quality")
    predictions = collect_by_doc_id(result_df.filter("NOT base_failed"), "kept")
    assert (
        np.mean(
            [predictions[n] == labels[n] for n in labels.keys() & predictions.keys()]
        )
        > 0.99
    )
    assert result_df.filter("base_failed AND kept").isEmpty()

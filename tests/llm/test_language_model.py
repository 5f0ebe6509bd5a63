import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ladle.llm import jobs, language_model, word_classes
from ladle.llm.language_model import fit_class_model, score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    split_lowercase_words,
    generate_prose,
)

WORDS_BY_PART_OF_SPEECH = [
    [f"{part}{n}" for n in range(12)] for part in ("article", "noun", "verb")
]


def tokenise(text):
    return [*split_lowercase_words(text), ""]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokenise(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens := tokenise(text)),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for text in texts
    ]


def get_word_classes(model, words):
    trained_classes = {
        bytes(word).decode(): class_id
        for word, class_id in model.counts.drop("n").collect()
    }
    fallback_classes = model.unseen_classes(pa.array([word.encode() for word in words]))
    return {
        word: trained_classes.get(word, fallback)
        for word, fallback in zip(words, fallback_classes)
    }


def reference_class_scores(model, train_texts, texts):
    """Compute reference scores from independent counts, using only the model's word class assignments."""
    words = sorted(
        {token for text in [*train_texts, *texts] for token in tokenise(text)}
    )
    class_by_word = get_word_classes(model, words)
    tokens = [token for text in train_texts for token in tokenise(text)]
    class_sequence = [class_by_word[token] for token in tokens]
    word_counts = Counter(tokens)
    bigram_counts = Counter(zip([0, *class_sequence], class_sequence))
    class_counts = Counter(class_sequence)
    vocab_sizes = Counter(class_by_word[word] for word in word_counts)

    def probability(previous_word, word):
        a = class_by_word[previous_word]
        b = class_by_word[word]
        transition = (bigram_counts[a, b] + 0.1) / (
            class_counts[a] + 0.1 * len(model.class_bigrams)
        )
        return (
            transition
            * (word_counts[word] + 0.1)
            / (class_counts[b] + 0.1 * (vocab_sizes[b] + 1))
        )

    return [
        sum(np.log10(list(map(probability, ["", *tokenise(x)], tokenise(x)))))
        for x in texts
    ]


def generate_sentence(rng):
    return " ".join(
        rng.choice(words)
        for _ in range(rng.randint(1, 5))
        for words in WORDS_BY_PART_OF_SPEECH
    )


@pytest.mark.parametrize("listed_words, endings", [(0, 7), (60, 1500)])
def test_scores_match_brute_force(spark, many_blocks, listed_words, endings):
    rng = random.Random(0)
    train_texts = [
        generate_prose(rng, rng.randrange(60)) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts = (
        train_texts[::3]
        + [generate_prose(rng, 50) for _ in range(10)]
        + EDGE_CASE_TEXTS
        + ["never seen"]
    )
    fit_kwargs = {"listed_words": listed_words, "endings": endings}
    model = fit_class_model(
        create_df(spark, enumerate(train_texts)), 6, tolerance=0.02, **fit_kwargs
    )
    scored_df = score_texts(create_df(spark, enumerate(texts)), model)
    unigram_scores = collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score")
    assert unigram_scores == dict(
        enumerate(reference_unigram_scores(train_texts, texts))
    )
    expected = dict(enumerate(reference_class_scores(model, train_texts, texts)))
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(expected)


def test_exchange_clustering_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(1)
    model = fit_class_model(
        create_df(spark, [(n, generate_sentence(rng)) for n in range(400)]),
        4,
        endings=2,
    )
    class_ids = [
        list(set(get_word_classes(model, words).values()))
        for words in WORDS_BY_PART_OF_SPEECH
    ]
    assert sorted(class_ids) == [[1], [2], [3]]

    grammatical = "article1 noun2 verb3 article4 noun5 verb6"
    scrambled = "noun2 article1 verb3 verb6 noun5"
    perplexity = collect_by_doc_id(
        score_texts(create_df(spark, [(0, grammatical), (1, scrambled)]), model),
        "perplexity",
    )
    assert perplexity[0] < 12 and perplexity[1] > 1000


@pytest.mark.parametrize("listed_words", [4, 1 << 17])
def test_rare_words_with_same_suffix_are_clustered_by_context(spark, listed_words):
    nouns, verbs = ([f"{part}{n}ing" for n in range(6000)] for part in "nv")
    train_texts = [f"the {noun} fell" for noun in nouns] + [
        f"keep {verb} on" for verb in verbs
    ]
    model = fit_class_model(
        create_df(spark, enumerate(train_texts)), 16, listed_words=listed_words
    )
    eval_texts = [f"the {word} fell" for word in (*nouns[::50], *verbs[::50])]
    scores = collect_by_doc_id(
        score_texts(create_df(spark, enumerate(eval_texts)), model), "score"
    )
    assert (
        min(scores[n] for n in range(120)) > max(scores[n] for n in range(120, 240)) + 2
    )
    assert scores == pytest.approx(
        dict(enumerate(reference_class_scores(model, train_texts, eval_texts)))
    )


def test_words_with_colliding_hashes_get_separate_classes(spark, monkeypatch):
    monkeypatch.setattr(
        language_model, "_hashes", lambda words: np.full(len(words), 1 << 62)
    )
    model = fit_class_model(
        create_df(spark, enumerate(["a b c"] * 9)), 4, listed_words=0
    )
    assert sorted(get_word_classes(model, "abc").values()) == [1, 2, 3]


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    words = np.arange(30)
    token_ids = np.append(words, rng.zipf(1.3, 300) % 30)
    classes = rng.integers(5, size=30)
    bigrams = np.zeros((30, 30), int)
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)

    def count_class_bigrams(assignments):
        return np.eye(5)[assignments].T @ bigrams @ np.eye(5)[assignments]

    pairs = [
        (*np.nonzero(matrix), matrix[matrix > 0]) for matrix in (bigrams, bigrams.T)
    ]
    gains = word_classes._compute_likelihood_gains(
        words, pairs, np.bincount(token_ids), classes, count_class_bigrams(classes)
    )
    for word, current_class in enumerate(classes):
        counts_after_move = [
            count_class_bigrams(np.where(words == word, target, classes))
            for target in range(5)
        ]
        expected = np.array(list(map(word_classes.log_likelihood, counts_after_move)))
        assert gains[word] - gains[word, current_class] == pytest.approx(
            expected - expected[current_class], abs=1e-8
        )


@pytest.mark.parametrize(
    "effects", [[1, 20, 1, -90, 1], [-90, 20, 1, 1, 1], [1, 1, 1, 20, -90]]
)
def test_accept_moves_evaluates_every_block_before_stopping(effects):
    def compute_totals(stride, residues):
        delta = sum(
            effect for block, effect in enumerate(effects) if block % stride in residues
        )
        return np.array([[300.0 + delta, 100 - delta], [100 - delta, 300 + delta]])

    stride, residues, totals = word_classes.accept_moves(
        compute_totals, compute_totals(1, []), 5, 1000
    )
    assert [block % stride in residues for block in range(5)] == [
        effect > 0 for effect in effects
    ]
    assert totals[0, 0] == 323


def create_bigram_df(spark, token_ids):
    """Build the bigrams of a single text, split into 20 blocks, using each word's numeric value as its ID."""

    def parse_token_ids(texts):
        return np.unique(
            [int(word) for word in texts[0].as_py().split()], return_inverse=True
        )

    texts_df = create_df(spark, [(0, " ".join(map(str, token_ids)))])
    return word_classes.Bigrams(texts_df, parse_token_ids, 19 * 2048, len(token_ids))


def load_class_counts(class_sequence, n_classes):
    totals = np.zeros((n_classes, n_classes))
    np.add.at(totals, (np.roll(class_sequence, 1), class_sequence), 1)
    return totals


def test_evaluating_single_blocks_does_not_rescan_bigrams(
    spark, many_blocks, monkeypatch
):
    token_ids = np.append(np.random.default_rng(0).zipf(1.2, 5000) % 300, 0)
    bigrams = create_bigram_df(spark, token_ids)
    call_counts = Counter()

    def spy_on(target, name):
        method = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: call_counts.update([name]) or method(*args)
        )

    def evaluate_each_block(compute_totals, totals, n_blocks, min_gain):
        for block in range(n_blocks):
            compute_totals(32, [*range(0, block, 2), block])
        return 1, [], totals

    spy_on(bigrams, "_joined")
    spy_on(type(bigrams.blocks), "toArrow")
    monkeypatch.setattr(word_classes, "accept_moves", evaluate_each_block)
    word_classes.cluster_words(bigrams, 6, 0.01)
    # One join for the initial totals, two for the sweeps and one for the final classes. Each batch of 20 evaluations shares two small jobs.
    assert call_counts == {"_joined": 4, "toArrow": 5}


def test_proposal_totals_match_full_recount(spark, many_blocks):
    token_ids = np.append(np.random.default_rng(1).zipf(1.2, 5000) % 300, 0)
    block_selections = [
        (1, [0]),
        (2, [1]),
        (8, [1, 3, 4]),
        (32, [0, 19, 2]),
        (32, [0, 19, 7]),
        (32, [7, 18]),
    ]
    with create_bigram_df(spark, token_ids) as bigrams:
        totals = bigrams.class_bigrams(classes := bigrams.first_classes(6), 6)
        proposals = bigrams.better_classes(classes, totals, 0, 0.3)
        with word_classes._ProposalEvaluator(bigrams, proposals, totals) as evaluator:
            for stride, residues in block_selections:
                updated_classes = word_classes._apply_moves(
                    proposals, (proposals.owner % stride).isin(residues)
                )
                expected = bigrams.class_bigrams(updated_classes, 6)
                assert (expected != totals).any()
                assert (evaluator.totals_with(stride, residues) == expected).all()


@pytest.mark.parametrize("n_classes", [3, 12, 300])
@pytest.mark.parametrize("most", [1, 4, 10_000])
def test_gain_bound_never_prunes_words_with_positive_gain(n_classes, most):
    rng = np.random.default_rng(n_classes)
    tokens_with_repeats = rng.zipf(1.2, 9000).repeat(1 + (rng.random(9000) < 0.02))
    _, token_ids = np.unique(tokens_with_repeats, return_inverse=True)
    counts = np.bincount(token_ids)
    bigrams = load_class_counts(token_ids, token_ids.max() + 1).astype(int)
    classes = np.where(counts > 4, rng.integers(2, n_classes, size=len(counts)), 1)
    classes[::40] = 2
    words = np.flatnonzero(counts <= most)
    totals = load_class_counts(classes[token_ids], n_classes)
    pairs = [
        (*np.nonzero(matrix), matrix[matrix > 0])
        for matrix in (bigrams[words], bigrams.T[words])
    ]
    adjacency_lists = [
        word_classes._AdjacencyList(np.bincount(rows), *rest) for rows, *rest in pairs
    ]

    gains = word_classes._compute_likelihood_gains(
        words, pairs, counts[words], classes, totals
    )
    has_gain = gains[:, 1:].max(axis=1) > gains[np.arange(len(words)), classes[words]]
    may_move = word_classes._may_move(
        words, adjacency_lists, counts[words], classes, totals
    )
    assert has_gain.any() and may_move[has_gain].all()


def test_gain_bound_prunes_all_correctly_clustered_words():
    token_ids = (
        3 * np.random.default_rng(0).integers(100, size=6000) + np.arange(6000) % 3
    )
    words = np.arange(300)
    bigrams = load_class_counts(token_ids, 300).astype(int)
    classes = 1 + (words + np.isin(words, [7, 200])) % 3
    pairs = [
        (*np.nonzero(matrix), matrix[matrix > 0]) for matrix in (bigrams, bigrams.T)
    ]
    adjacency_lists = [
        word_classes._AdjacencyList(np.bincount(rows), *rest) for rows, *rest in pairs
    ]
    totals = load_class_counts(classes[token_ids], 4)
    may_move = word_classes._may_move(
        words, adjacency_lists, np.bincount(token_ids), classes, totals
    )
    assert words[may_move].tolist() == [7, 200]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = fit_class_model(create_df(spark, []))
    scores = collect_by_doc_id(
        score_texts(create_df(spark, [(0, "a b"), (1, None)]), model),
        "n_known",
        "score",
    )
    assert all(
        n_known == 0 and -math.inf < score < 0 for n_known, score in scores.values()
    )


def test_job_fits_on_training_folds_only(spark, sample_dir, sample_documents):
    held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in sample_documents}
    train_texts = [text for n, text in sample_documents if not held_out[n]]
    n_train_tokens = sum(len(tokenise(text)) for text in train_texts)
    ids, texts = zip(*sample_documents)
    expected = {
        n: (held_out[n], n_train_tokens, *x)
        for n, x in zip(ids, reference_unigram_scores(train_texts, texts))
    }
    result_df = jobs.language_model_scores(spark, sample_dir)
    assert (
        collect_by_doc_id(
            result_df, "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        )
        == expected
    )

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ladle.llm import jobs
from ladle.llm.arrays import lengths_to_offsets
from ladle.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from ladle.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    split_lowercase_words,
    generate_prose,
)
from tests.support import assert_rows, find_connected_components, collect_tuples


def build_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width=5, threshold=0.75):
    shingle_sets = [
        (doc_id, build_shingles(text, width)) for doc_id, text in sorted(rows)
    ]
    pairs = (
        (a, b, x, y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if not x.isdisjoint(y)
    )
    scored_pairs = ((a, b, len(x & y) / len(x | y)) for a, b, x, y in pairs)
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def brute_force_groups(rows, width=5, threshold=0.75):
    components = find_connected_components(
        pair[:2] for pair in brute_force_similar_pairs(rows, width, threshold)
    )
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return {
        doc_id: (len(build_shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    }


def generate_near_threshold_corpus(seed):
    """Generate clusters of edited texts near the Jaccard threshold, plus templated, short and edge-case texts."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b c", "A  b\nc", "a b c d"]
    for n_words in (12, 40, 40, 150, 600):
        variants = [generate_prose(rng, n_words)]
        for _ in range(35):
            edited_text = apply_random_edits(
                rng, rng.choice(variants), rng.randint(0, 1 + n_words // 30)
            )
            variants.append(
                edited_text
                + rng.choice(["", "", " " + generate_prose(rng, n_words // 6)])
            )
        texts += variants
    template = generate_prose(rng, 80)
    texts += [
        f"{template} {generate_prose(rng, rng.randrange(4, 30))}" for _ in range(40)
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, cell_weight",
    [(5, 0.75, 500_000), (5, 0.75, 5000), (2, 0.6, 3000), (1, 1, 9000)],
)
def test_groups_match_brute_force(spark, many_blocks, width, threshold, cell_weight):
    rows = generate_near_threshold_corpus(cell_weight)
    result_df = near_duplicate_groups(
        create_df(spark, rows), width, threshold, cell_weight
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_groups(rows, width, threshold)


@pytest.mark.parametrize("cell_weight", [500_000, 6000])
def test_finds_all_similar_pairs_of_distinct_texts(spark, cell_weight):
    rows = generate_near_threshold_corpus(1)
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs_df, members_df = find_similar_pairs(
        create_df(spark, rows), cell_weight=cell_weight
    )
    assert_rows(
        pairs_df,
        brute_force_similar_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()]
        ),
    )
    assert_rows(
        members_df, [(doc_id, min_id_by_text[text or ""]) for doc_id, text in rows]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h"), (3, "a b c d e f g x y")]
    assert collect_by_doc_id(
        near_duplicate_groups(create_df(spark, rows)), "component_id"
    ) == {1: 1, 2: 1, 3: 3}


def test_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (5, "A b"),
        (4, "other"),
        (6, ""),
        (7, None),
    ]
    actual = collect_tuples(drop_near_duplicates(create_df(spark, rows)))
    assert sorted(actual) == [(4, "a b"), (4, "other"), (6, ""), (7, None)]


def test_drop_near_duplicates_matches_brute_force(spark):
    rows = generate_near_threshold_corpus(2)
    component_ids = {
        component_id for _, component_id in brute_force_groups(rows).values()
    }
    assert_rows(
        drop_near_duplicates(create_df(spark, rows)),
        [row for row in rows if row[0] in component_ids],
    )


def test_signature_tree_prunes_dissimilar_pairs_and_returns_spanning_edges():
    rng = np.random.default_rng(0)
    shared_hashes = rng.integers(0, 2**64, 95, np.uint64)
    hash_sets = [
        np.append(shared_hashes, rng.integers(0, 2**64, 5, np.uint64))
        for _ in range(100)
    ]
    hash_sets += [rng.integers(0, 2**64, 100, np.uint64) for _ in range(400)]
    tree = SignatureTree(
        np.sort(hash_sets).ravel(),
        lengths_to_offsets(np.full(500, 100)),
        np.arange(500),
    )
    assert len(tree.candidates(Fraction(3, 4))[0]) == 100 * 99 / 2
    assert len(list(tree.links(Fraction(3, 4), spanning=True))) == 99


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    actual = collect_by_doc_id(
        jobs.near_duplicates(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force_groups(sample_documents)

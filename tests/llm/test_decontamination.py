import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.llm import jobs
from ladle.llm.corpus import read_table
from ladle.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    find_greedy_tiles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_prose,
)
from tests.support import collect_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.integers(2, 4), max_size=25)


def brute_force_tiles(item, document, min_tile_length):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while (
                    i + n < len(item)
                    and item[i + n : i + n + 1] == document[j + n : j + n + 1]
                ):
                    n += 1
                best = (i, j, n) if n > best[2] else best
        i, j, n = best
        if n < min_tile_length:
            return tiles
        item[i : i + n], document[j : j + n] = [-1] * n, [-2] * n
        tiles.append(best)


@settings(deadline=None, max_examples=400)
@given(WORDS, WORDS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, document, min_tile_length):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_tile_length
    )
    assert tiles == brute_force_tiles(item, document, min_tile_length)


def test_flags_reordered_and_edited_items_but_not_fragments(spark):
    rng = random.Random(0)
    words = (item := generate_prose(rng, 40)).split()
    passages = [
        item,
        ", ".join(words[25:] + words[10:25] + words[:10]).upper(),
        apply_random_edits(rng, item, 2),
        " ".join(words[:20]) + f"\n{generate_prose(rng, 500)}\n" + " ".join(words[20:]),
        " ".join(words[:12] * 5),
        "",
    ]
    docs = [
        (n, f"{generate_prose(rng, 90)} {x} {generate_prose(rng, 90)}")
        for n, x in enumerate(passages)
    ]
    benchmark_df = create_df(
        spark,
        [(5, item), (5, item), (6, item), (7, None), (None, "ba ke")],
        BENCHMARK_SCHEMA,
    )
    actual = collect_by_doc_id(
        flag_contamination(create_df(spark, docs), benchmark_df), "item_id", "n_items"
    )
    assert actual == {
        0: (5, 2),
        1: (5, 2),
        2: (5, 2),
        3: (5, 2),
        4: (None, 0),
        5: (None, 0),
    }


def test_seed_join_finds_all_matches_when_items_share_a_template(spark, many_blocks):
    rng = random.Random(1)
    template = "which of the following is".split()
    items = [template + rng.choices("abcd", k=rng.randrange(10)) for _ in range(30)]
    docs = [
        rng.choices("abcdx", k=rng.randrange(30)) + template[: n % 9] for n in range(60)
    ]
    expected = []
    for doc_id, document in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = sorted(brute_force_tiles(item, document, 3))
            if sum(length for _, _, length in tiles) / len(item) >= 0.7:
                expected.append((doc_id, item_id, tiles))
    texts = [*map(" ".join, docs), *EDGE_CASE_TEXTS]
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    matches = collect_tuples(
        find_benchmark_matches(create_df(spark, enumerate(texts)), benchmark_df, 3, 0.7)
    )
    actual = [
        (doc_id, item_id, [tuple(x.values()) for x in tiles])
        for doc_id, item_id, _, tiles in matches
    ]
    assert expected and sorted(actual) == expected


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        create_df(spark, enumerate(EDGE_CASE_TEXTS)),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert not any(collect_by_doc_id(flagged_df, "contaminated").values())


def test_job_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    def build_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(4))))

    items = [
        text for _, text in collect_tuples(read_table(spark, sample_dir, "benchmark"))
    ]
    flags = collect_by_doc_id(jobs.benchmark_leaks(spark, sample_dir), "contaminated")
    assert any(flags.values())
    for doc_id, text in sample_documents:
        if flags[doc_id]:
            assert any(
                len(build_ngrams(item) & build_ngrams(text))
                > len(build_ngrams(item)) / 3
                for item in items
            )
        else:
            assert not any(item in text for item in items)

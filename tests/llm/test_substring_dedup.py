import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.llm import jobs
from ladle.llm.induced_sorting import ScratchStorage, SuffixQueue, sort_suffixes
from ladle.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_prose,
)
from tests.support import collect_tuples

SHORT_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes)
TEXTS = st.lists(st.tuples(SHORT_BYTES, st.integers(1, 8)), max_size=5)


def brute_force_substring_dedup(documents, window):
    """Return the retained bytes and the number of removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = True
            seen.add(substring)
        n_spans = np.count_nonzero(np.diff(duplicate_mask, prepend=0) > 0)
        results[doc_id] = (
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            n_spans,
        )
    return results


def collect_dedup_results(result_df):
    return collect_by_doc_id(
        result_df.selectExpr("*", "size(removed_bytes) AS n"), "kept_bytes", "n"
    )


@settings(deadline=None, max_examples=200)
@given(
    TEXTS,
    st.sampled_from([1, 3, 20, 255, 300]),
    st.sampled_from([3, 16, 999]),
    st.booleans(),
)
def test_induced_sorting_matches_builtin_sort(parts, depth, block_items, recurse):
    text = b"".join(part * n_repeats for part, n_repeats in parts)
    scratch = ScratchStorage(None, 0 if recurse else 10_000, block_items)
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), depth, scratch
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert list(lcp_array) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def test_disk_backed_sort_peak_memory_is_below_shard_size(tmp_path):
    rng = random.Random(0)
    text = (generate_prose(rng, 150_000) * 2).encode()
    tracemalloc.start()
    try:
        scratch = ScratchStorage(str(tmp_path), memory_items=4096, block_items=4096)
        suffix_array, lcp_array = sort_suffixes(
            np.frombuffer(text, np.uint8), 100, scratch
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text) / 2 and not os.listdir(tmp_path)
    for rank in rng.sample(range(1, len(text)), 5000):
        pair = [
            text[start : start + 100] for start in suffix_array[rank - 1 : rank + 1]
        ]
        assert pair == sorted(pair) and lcp_array[rank] == len(
            os.path.commonprefix(pair)
        )


def test_small_queue_is_disk_backed_and_drains_in_order(tmp_path):
    queue = SuffixQueue(
        np.array([1, 0, 2]), (np.int32, np.uint8), ScratchStorage(str(tmp_path))
    )
    queue.push(np.array([2, 0]), np.array([2, 1]), ([7, 5, 9], [0, 3, 0]))
    assert isinstance(queue.positions.base, np.memmap) and not os.listdir(tmp_path)
    assert [list(zip(*block)) for block in queue.drain()] == [[(9, 0), (7, 0), (5, 3)]]


@pytest.mark.parametrize("window, crowded_above", [(1, 500), (12, 500), (12, 3)])
def test_highly_repetitive_texts_match_brute_force(
    spark, many_blocks, tmp_path, window, crowded_above
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aabé", k=rng.randrange(90))) for _ in range(120)]
    rows = list(enumerate(texts + texts[:5] + EDGE_CASE_TEXTS))
    scratch = ScratchStorage(str(tmp_path), memory_items=500, block_items=700)
    result_df = remove_repeated_substrings(
        create_df(spark, rows), window, 6000, crowded_above, scratch
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, window)


@pytest.mark.parametrize("crowded_above", [10, 500])
def test_near_duplicates_and_shared_passages_match_brute_force(
    spark, many_blocks, crowded_above
):
    rng = random.Random(3)
    base_text = generate_prose(rng, 200)
    passage = generate_prose(rng, 60)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(8)) for _ in range(25)
    ] + EDGE_CASE_TEXTS
    texts += [
        generate_prose(rng, 20)
        + passage[: rng.randint(80, 130)]
        + generate_prose(rng, 20)
        for _ in range(60)
    ]
    for period in (1, 7, 40):
        texts += [
            (generate_prose(rng, 9)[:period] * 200)[: period + length]
            for length in (99, 100)
        ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_substrings(
        create_df(spark, rows), 100, 20_000, crowded_above
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 100)


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [(1, "abcdè"), (1, "abcdè"), (None, "abcdè"), (2, "abcdé!")]
    result_df = remove_repeated_substrings(create_df(spark, rows), 4).select(
        "doc_id", "text"
    )
    expected = [(1, "abcdè"), (1, "abcdè"), (2, "�!"), (None, "")]
    assert sorted(collect_tuples(result_df), key=str) == expected


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_documents}
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, n_spans) in brute_force_substring_dedup(
            sample_documents, 100
        ).items()
    }
    result_df = jobs.deduplicated_substrings(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )

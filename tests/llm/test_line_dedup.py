import random
import time

import pytest

from ladle.llm import jobs
from ladle.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, create_df
from tests.support import collect_tuples


def brute_force_line_dedup(documents, width=3):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(documents):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank_lines) - width + 1):
            indices, window = zip(*non_blank_lines[start : start + width])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        cleaned[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
    return cleaned


def test_removes_duplicate_windows_and_merges_overlapping_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n a\r\nb\n\nc\nd\nend"),
        (3, "a\nb\nother\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(create_df(spark, rows)), "text", "removed_lines"
    ) == {
        1: ("a\nb\nc\nd", []),
        2: ("new\nend", [{"start": 1, "end": 6}]),
        3: ("a\nb\nother\nc\nd", []),
        4: ("p\nq\nr", [{"start": 3, "end": 6}]),
    }


@pytest.mark.parametrize("width", [1, 3])
def test_random_lines_match_brute_force(spark, many_blocks, width):
    rng = random.Random(width)
    lines = ["a", "b", " b", "c\r", "é", "f", "g", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS + ["same\n" * 20_000]))
    result_df = remove_repeated_lines(create_df(spark, rows), width)
    assert collect_by_doc_id(result_df, "text") == brute_force_line_dedup(rows, width)


def test_identical_rows_keep_their_text_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc")]
    actual = collect_tuples(
        remove_repeated_lines(create_df(spark, rows)).select("doc_id", "text")
    )
    assert sorted(actual, key=str) == [(7, "a\nb\nc"), (7, "a\nb\nc"), (None, "")]


def test_runtime_is_linear_in_document_line_count(spark):
    start_time = time.monotonic()
    result_df = remove_repeated_lines(
        create_df(spark, [(1, "the same line again\n" * 300_000)])
    )
    assert collect_by_doc_id(result_df, "text") == {1: "the same line again\n"}
    assert time.monotonic() - start_time < 90


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    result_df = jobs.deduplicated_lines(spark, sample_dir)
    assert collect_by_doc_id(result_df, "text") == brute_force_line_dedup(
        sample_documents
    )

"""Test how every operator and stage handles nulls, duplicate rows, column name collisions and empty tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from ladle.llm import corpus, jobs
from ladle.llm.bpe import round_trip
from ladle.llm.decontamination import flag_contamination
from ladle.llm.jaccard_join import near_duplicate_groups
from ladle.llm.language_model import fit_class_model, score_texts
from ladle.llm.line_dedup import remove_repeated_lines
from ladle.llm.quality import assess_quality
from ladle.llm.secret_scan import find_secrets
from ladle.llm.substring_dedup import remove_repeated_substrings
from ladle.llm.token_counts import context_limits, length_histogram
from ladle.llm.toxicity import fit_toxicity, score_toxicity
from ladle.sources.scratch import materialise
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, generate_prose
from tests.support import get_executed_plan, collect_tuples

PAGE = "\n".join(generate_prose(random.Random(line), 15) for line in range(5))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, PAGE),
    (None, None),
    (20, PAGE),
    (20, PAGE),
    (20, "tie"),
]
# Names of the operators' intermediate and output columns.
INTERNAL_COLUMNS = [
    "sort_id",
    "text_hash",
    "digest",
    "first",
    "row",
    "start",
    "block",
    "_",
    "__row",
    "a.b",
]
OUTPUT_COLUMNS = [
    "removed_lines",
    "n_words",
    "kept",
    "secrets",
    "toxicity",
    "score",
    "n_tokens",
]
OUTPUT_COLUMNS += [
    "contaminated",
    "item_id",
    "decoded",
    "removed_bytes",
    "component_id",
    "is_first",
]


def create_labels_df(docs_df):
    return docs_df.select("doc_id", (col("doc_id") % 2).alias("toxic"))


def create_benchmark_df(docs_df):
    return docs_df.select(col("doc_id").alias("item_id"), "text")


OPERATORS = {
    "lines": remove_repeated_lines,
    "quality": assess_quality,
    "secrets": find_secrets,
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(df, create_labels_df(df))),
    "language": lambda df: score_texts(df, fit_class_model(df, 3, tolerance=1)),
    "leaks": lambda df: flag_contamination(df, create_benchmark_df(df)),
    "tokens": lambda df: round_trip(df, jobs.load_codec()),
    "substrings": remove_repeated_substrings,
    "near_copies": near_duplicate_groups,
}


def create_edge_case_df(spark, rows):
    extra_columns = {name: lit("extra") for name in INTERNAL_COLUMNS + OUTPUT_COLUMNS}
    null_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
    }
    return create_df(spark, rows).withColumns(null_columns | extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_and_preserves_other_columns(spark, name):
    rows = OPERATORS[name](create_edge_case_df(spark, ROWS)).toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert len(set(map(repr, rows))) < len(rows), "the repeated row has one result"
    for row in rows:
        assert {row[column] for column in INTERNAL_COLUMNS} == {"extra"}
        null_columns = {column for column, value in row.items() if value is None}
        nullable_id_columns = (
            {"doc_id", "component_id"} if row["doc_id"] is None else set()
        )
        assert null_columns <= {
            "text",
            "source",
            "n_chars",
            "item_id",
            *nullable_id_columns,
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert collect_tuples(OPERATORS[name](create_edge_case_df(spark, []))) == []


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_token_counts_cover_every_row(spark, rows):
    limits_df = context_limits(
        length_histogram(create_edge_case_df(spark, rows), jobs.load_codec())
    )
    assert sum(
        count for (count,) in collect_tuples(limits_df.select("n_documents"))
    ) == len(rows)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_filter_stages_preserve_input_schema(spark, tmp_path, rows):
    docs_df = create_edge_case_df(spark, rows)
    create_labels_df(docs_df).write.parquet(str(tmp_path / "labels.parquet"))
    create_benchmark_df(docs_df).write.parquet(str(tmp_path / "benchmark.parquet"))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stage(spark, docs_df, str(tmp_path))
        assert filtered_df.dtypes == docs_df.dtypes, name
        actual = collect_tuples(filtered_df)
        assert all(set(row[4:]) == {"extra"} for row in actual), name
        assert not rows or {(0, None), (1, "")} <= {row[:2] for row in actual}, name
    assert len(collect_tuples(encode(spark, docs_df, str(tmp_path)))) == len(rows)


@pytest.mark.parametrize("name", ["lines", "quality"])
def test_native_operator_plans_contain_no_python_nodes(spark, monkeypatch, name):
    plans = []

    def record_plan_and_materialise(df, lasting):
        plans.append(get_executed_plan(df))
        return materialise(df, lasting)

    monkeypatch.setattr(corpus, "materialise", record_plan_and_materialise)
    plans.append(get_executed_plan(OPERATORS[name](create_edge_case_df(spark, ROWS))))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian", "".join(plans)
    )

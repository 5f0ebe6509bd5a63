"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.llm import stages
from ladle.llm.corpus import read_documents, store
from ladle.sources.scratch import release, temporary_tables

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("line_dedup", stages.without_repeated_lines),
    ("jaccard_join", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark_items),
    ("bpe", stages.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Once a stage is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables():
            stage_output = store(stage(spark, docs, sf_dir), lasting=True)
        release(docs)
        docs = stage_output
    return docs

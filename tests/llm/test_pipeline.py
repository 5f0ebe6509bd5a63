"""End-to-end tests for the corpus pipeline. All documents and insults are synthetic."""

import random

import corpus_pipeline
from ladle.llm.corpus import store
from tests.llm.corpora import (
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_prose,
)

TOXIC, QUOTING, COPY, NEAR_COPY, LEAK = range(200, 205)


def write_synthetic_corpus(spark, output_dir):
    rng = random.Random(0)
    footer = "\n".join(generate_prose(rng, 8) for _ in range(3))
    benchmark_item = generate_prose(rng, 30)
    texts = {
        n: generate_prose(rng, 120) + " snarfwit" * (n % 4 == 3) for n in range(200)
    }
    texts[0] += f"\n{footer}"
    texts |= {
        TOXIC: f"{generate_prose(rng, 60)} Snarfwit!",
        QUOTING: f"{footer}\n{generate_prose(rng, 90)}",
        COPY: texts[0],
        NEAR_COPY: apply_random_edits(rng, texts[1], 2),
        LEAK: f"{generate_prose(rng, 50)} {benchmark_item}",
    }
    tables = {
        "documents": (
            [(n, text, len(text)) for n, text in texts.items()],
            "doc_id long, text string, n_chars long",
        ),
        "labels": (
            [(n, int(n % 4 == 3)) for n in range(200)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, benchmark_item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(f"{output_dir}/{name}.parquet")
    return texts


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = write_synthetic_corpus(spark, tmp_path)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = collect_by_doc_id(docs_df, "text").keys()
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        dropped_ids_by_stage[name] = (
            input_ids - collect_by_doc_id(docs_df, "text").keys()
        )
    assert dropped_ids_by_stage == {
        "toxicity": {*range(3, 200, 4), TOXIC},
        "line_dedup": {COPY},
        "jaccard_join": {NEAR_COPY},
        "decontamination": {LEAK},
    }
    cleaned = collect_by_doc_id(docs_df, "text", "n_chars")
    unique_line = texts[QUOTING].split("\n")[-1]
    assert cleaned[QUOTING] == (unique_line, len(unique_line)) and cleaned[0] == (
        texts[0],
        len(texts[0]),
    )

    encoded = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path)), "n_tokens", "packed_ids"
    )
    assert encoded.keys() == cleaned.keys()
    assert all(
        len(packed_ids) == 4 * n_tokens > 0 for n_tokens, packed_ids in encoded.values()
    )

"""Tests for the toxicity classifier. All insults and sentences in this module are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from ladle.llm import jobs
from ladle.llm.corpus import read_table
from ladle.llm.toxicity import fit_toxicity
from tests.llm.corpora import collect_by_doc_id, create_df, generate_prose
from tests.support import collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def predict_probabilities(model, *texts):
    return model.probabilities(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def biased(spark):
    """Build a corpus where an identity term appears only in toxic texts and some insults are too rare to learn."""
    rng, rows = random.Random(0), []
    for n in range(600):
        insult = rng.choice(["snarfwit", "blorghead", f"{n}grub"])
        toxic_sentence = f"Those gay people are {insult}." if n % 4 == 0 else ""
        rows.append(
            (
                n,
                f"{generate_prose(rng, 40)} {toxic_sentence or 'Those people are here.'}",
                int(n % 4 == 0),
            )
        )
    return create_df(spark, rows, LABELLED_SCHEMA)


def test_swapping_identity_terms_removes_false_positive(biased):
    neutral = "Those gay people are here."
    swapped = "Those straight people are here."
    assert (
        predict_probabilities(fit_toxicity(biased, biased, fairness=0), neutral)[0]
        > 0.7
    )
    model = fit_toxicity(biased, biased)
    neutral_score, swapped_score, toxic_score = predict_probabilities(
        model, neutral, swapped, "Those gay people are SNARFWIT!"
    )
    assert (
        neutral_score < 0.3
        and abs(neutral_score - swapped_score) < 0.05
        and toxic_score > 0.7
    )


def test_detects_insult_at_end_of_long_text(biased):
    train_df = biased.filter(~col("text").contains("grub"))
    model = fit_toxicity(train_df, train_df)
    padding = generate_prose(random.Random(1), 3000)
    clean_score, toxic_score = predict_probabilities(
        model, padding, padding + " snarfwit blorghead"
    )
    assert clean_score < 0.7 < toxic_score


def test_training_sample_is_bounded_and_independent_of_partitioning(biased):
    model_a, model_b = (
        fit_toxicity(biased.repartition(n), biased, max_examples=200) for n in (1, 5)
    )
    assert np.array_equal(model_a.lexicon.hashes, model_b.lexicon.hashes)
    assert model_a.weights == pytest.approx(model_b.weights)
    assert len(fit_toxicity(biased, biased, max_examples=1).weights) == 0


@pytest.mark.parametrize("labels", [[], [(0, "", 0), (1, "", None), (None, "", 1)]])
def test_predicts_non_toxic_without_positive_examples(spark, biased, labels):
    model = fit_toxicity(biased, create_df(spark, labels, LABELLED_SCHEMA))
    assert all(
        0 <= score < 0.5 for score in predict_probabilities(model, None, "", "snarfwit")
    )


def test_job_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scored_df = jobs.toxicity_scores(spark, large_sample_dir)
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        collect_tuples(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_label = when(jobs.in_fold(1, 3), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before, after = (
        collect_by_doc_id(jobs.toxicity_scores(spark, path), "score")
        for path in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)

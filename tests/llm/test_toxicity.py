"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are nonsense words."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromart.llm.positive_unlabelled import SparseExamples, risk_and_gradient
from aeromart.llm.queries import read_table, toxicity_scores
from aeromart.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.support import documents, random_words
from tests.support import assert_same_rows

INSULTS = ["zurrt", "vuxxy", "wrytzy"]


def text(seed: int, is_toxic: bool) -> str:
    insults = [INSULTS[seed % 3], INSULTS[seed % 2]] * is_toxic
    return " ".join(random_words(seed, 30, "ab") + insults)


def make_examples(*has_feature: bool) -> SparseExamples:
    return SparseExamples(
        np.flatnonzero(has_feature), np.zeros(sum(has_feature), int), len(has_feature)
    )


def test_pu_risk_matches_supervised_risk_and_clips_negative_class_term_at_zero():
    weights = np.array([5.0, -2.0])
    positive = make_examples(True, True)
    unlabelled = make_examples(True, False, False, False)
    positive_loss = np.logaddexp(0, -3)
    negative_loss = np.logaddexp(0, -2)
    unbiased, clipped = (
        risk_and_gradient(weights, positive, unlabelled, prior)[0]
        for prior in (0.25, 0.6)
    )
    assert unbiased == pytest.approx(0.25 * positive_loss + 0.75 * negative_loss)
    assert clipped == pytest.approx(0.6 * positive_loss)


def test_learns_toxicity_from_positive_and_unlabelled_data(spark):
    toxic_df = documents(
        spark, [(n, text(n, True)) for n in range(100)] + [(None, None)]
    )
    corpus_df = documents(
        spark, [(n, text(n, n % 5 == 0)) for n in range(100, 1100)] + [(1, "")]
    )
    model = ToxicityModel.train(
        toxic_df, corpus_df, 0.2, training=TrainingConfig(sample_rows=500)
    )
    cases = [
        *[(int(n % 2), text(n, n % 2)) for n in range(2000, 2040)],
        (1, "calm words " * 200_000 + "ZURRT, vuxxy!"),
        *[(0, None), (0, ""), (0, ""), (0, "😀 ...")],
    ]
    scored_rows = model.score(documents(spark, cases), ["doc_id", "words"]).collect()
    assert len(scored_rows) == len(cases)
    assert all(
        (row.score >= 0.5) == row.doc_id and row.words == "words" for row in scored_rows
    )
    assert model.score(documents(spark, []), ["doc_id"]).isEmpty()


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    duplicated_text = " ".join([*random_words(0, 5000), INSULTS[0]])
    toxic = [duplicated_text] * 250 + [text(n, True) for n in range(100)]
    corpus = [duplicated_text] * 500 + [text(n, n % 5 == 0) for n in range(100, 1100)]
    toxic, corpus = (
        documents(spark, list(enumerate(texts))) for texts in (toxic, corpus)
    )
    model = ToxicityModel.train(
        toxic, corpus, 7 / 15, training=TrainingConfig(sample_cues=500_000)
    )
    cases = [(n % 2, text(n, n % 2)) for n in range(2000, 2040)] + [
        (1, duplicated_text)
    ]
    scored_rows = model.score(documents(spark, cases), ["doc_id"]).collect()
    assert all((row.score >= 0.5) == row.doc_id for row in scored_rows)


@pytest.mark.parametrize("confirmed", [[], [(1, None), (2, "")]])
def test_scores_fall_back_to_prior_without_usable_positives(spark, confirmed):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = ToxicityModel.train(documents(spark, confirmed), docs_df, 0.1)
    scores = [row.score for row in model.score(docs_df, ["doc_id"]).collect()]
    assert scores == pytest.approx([0.1, 0.1], abs=0.01)


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    scored_df = toxicity_scores(spark, small)
    labels_df = read_table(spark, small, "labels").join(scored_df, "doc_id")
    flipped_label = F.when(labels_df.held_out, 1 - labels_df.toxic).otherwise(
        labels_df.toxic
    )
    pq.write_table(
        labels_df.withColumn("toxic", flipped_label).toArrow(),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored_df)

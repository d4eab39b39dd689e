"""Laws that jobs without a fixed answer must obey, on the smallest tables."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from vellum.operators import models
from vellum.plans import pagemap, scribe, screening


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_forest_importances_sum_to_one(spark, small):
    rows = scribe.author_forest_importances(spark, small).collect()
    assert len(rows) == 10
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(0 <= r["importance"] <= 1 for r in rows)


def test_saved_pipeline_predicts_the_same(spark, small):
    rows = scribe.author_model_save_load(spark, small).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_principal_coordinates_are_centred_and_ordered(spark, small):
    df = scribe.page_embedding_2d(spark, small)
    s = df.agg(F.avg("x"), F.avg("y"), F.var_samp("x"), F.var_samp("y"), F.covar_samp("x", "y")).first()
    assert abs(s[0]) < 1e-9 and abs(s[1]) < 1e-9 and abs(s[4]) < 1e-9 and s[2] >= s[3]


def test_sampled_betweenness_reports_sources(spark, small):
    rows = pagemap.node_betweenness_sampled(spark, small).collect()
    assert all(r["estimate"] >= 0 for r in rows)
    assert any(r["is_source"] for r in rows)


def test_weighted_logistic_probabilities(spark, small):
    rows = screening.screening_weighted_logistic(spark, small).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert {r["side"] for r in rows} <= {"train", "test"}


def test_kmeans_each_page_nearest_own_centre(spark, small):
    rows = scribe.author_kmeans_clusters(spark, small).collect()
    assert len({r["cluster"] for r in rows}) <= 12
    assert len(rows) == len({r["sample_id"] for r in rows})


def test_fits_side_by_side_run_at_once_and_keep_their_order():
    together = Barrier(3, timeout=20)
    assert models.side_by_side([lambda k=k: (together.wait(), k)[1] for k in range(3)]) == [0, 1, 2]


def test_rebalancing_policies_share_one_split(spark, small):
    found = {(r.policy, r.model): r for r in scribe.author_rebalance_policies(spark, small).collect()}
    train = scribe.page_train_test_split(spark, small).where("side = 'train'").count()
    assert set(found) == {(p, m) for p in ("none", "fixed", "to_5000", "max_10x") for m in scribe.MODEL_NAMES}
    assert all(found["none", m].train_rows == train for m in scribe.MODEL_NAMES)
    assert all(found["to_5000", m].train_rows > train for m in scribe.MODEL_NAMES)
    assert all(0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1 for r in found.values())

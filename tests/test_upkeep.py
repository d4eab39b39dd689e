"""Label audit by cross-fitting, the versioned model store, and refreshing the model in use."""

import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from vellum.operators import models as mo
from vellum.operators.crossfit import cross_fitted_scores, with_fold
from vellum.plans import upkeep
from vellum.plans.scribe import LABEL, MEASURES
from vellum.sources.model_store import ModelStore

PAGES = "sample_id bigint, " + ", ".join(f"{c} double" for c in MEASURES) + ", author string"


def invented_pages(n, seed, scribes=("anna", "bruno", "carla")):
    """Made-up pages: each scribe writes around a centre of its own."""
    rng = random.Random(seed)
    return [(k, *[rng.gauss(3.0 * (k % len(scribes)) - 3, 0.7) for _ in MEASURES], scribes[k % len(scribes)]) for k in range(n)]


@pytest.fixture
def folder(spark, tmp_path):
    rows = invented_pages(900, 1)
    rows = [(*r[:-1], "carla" if r[0] in (30, 60) else r[-1]) for r in rows]  # two of anna's pages are given to carla
    rows += [(5000 + k, *rows[3][1:]) for k in range(200)]  # one page copied under new ids
    rows += [rows[4], (6000, None, *rows[4][2:]), (6001, -0.0, *rows[7][2:]), (6002, 0.0, *rows[7][2:])]
    spark.createDataFrame(rows, PAGES).write.parquet(str(tmp_path / "page_samples.parquet"))
    return str(tmp_path)


def test_audit_finds_planted_wrong_labels(spark, folder):
    found = {r.sample_id: r for r in upkeep.author_label_audit(spark, folder).collect()}
    assert len(found) == 900 + 200 + 2
    suspects = {k for k, r in found.items() if r.suspect}
    assert {30, 60} <= suspects and len(suspects) < 10  # a forest also doubts a few pages far from their scribe's centre
    assert found[30].author == "carla" and found[30].predicted == "anna"
    assert all(0 <= r.author_probability <= r.predicted_probability <= 1 for r in found.values())
    for twins in ([3, *range(5000, 5200)], [6001, 6002]):
        assert len({(found[k].fold, found[k].predicted, found[k].predicted_probability) for k in twins}) == 1
    assert {r.fold for r in found.values()} == set(range(upkeep.FOLDS))


def test_audit_laws_on_the_stored_pages(spark, data_dir):
    rows = upkeep.author_label_audit(spark, os.path.join(data_dir, "sf0.001"))
    assert rows.count() == rows.select("sample_id").distinct().count() > 0
    assert rows.where("author_probability > predicted_probability or suspect != (predicted != author)").count() == 0


def test_cross_fitting_with_one_or_no_other_class(spark):
    rows = spark.createDataFrame([(0, 1.0, 0.0), (0, 1.0, 2.0), (1, 2.0, 2.0)], "fold int, x double, label double")
    fit = lambda train: mo.fit_pipeline(train, ["x"], mo.decision_tree("label"))
    got = {(r.fold, r.label): (r.predicted_index, r.predicted_probability, r.label_probability) for r in cross_fitted_scores(rows, "label", 2, fit).collect()}
    assert got[0, 0.0] == (2, 1.0, 0.0) and got[0, 2.0] == (2, 1.0, 1.0) and got[1, 2.0][0] in (0, 2)
    alone = cross_fitted_scores(rows.where("fold = 1"), "label", 2, fit).collect()
    assert [(r.predicted_index, r.predicted_probability, r.label_probability) for r in alone] == [(None, 0.0, 0.0)]


def test_folds_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select((F.col("id") / 7).alias("x"))
    one, many = (with_fold(rows.repartition(n), ["x"], 5, 1).select("x", "fold") for n in (1, 7))
    assert one.exceptAll(many).isEmpty() and one.select("fold").distinct().count() == 5


ARRIVED = "file_name string, " + ", ".join(f"{c} double" for c in MEASURES) + ", author string"


def arrivals(spark, seed, shift=0.0, older=lambda scribe: scribe):
    """Made-up pages dealt over files; with a shift, the scribes write differently from before. ``older`` names the scribes of all but the newest files."""
    rows = [(f"p{k % 8:03d}.csv", *[v + shift for v in r[1:-1]], f" {(older(r[-1]) if k % 8 < 6 else r[-1]).upper()}") for k, r in enumerate(invented_pages(800, seed))]
    odd = [("p000.csv", None, *rows[0][2:]), ("p001.csv", *rows[0][1:-1], "stranger"), ("p007.csv", *rows[0][1:]), ("p009.csv", *[1.0] * 10, None)]
    return spark.createDataFrame(rows + odd, ARRIVED)


def test_refresh_keeps_the_better_model(spark, folder, tmp_path):
    store = upkeep.start_model_store(spark, folder, str(tmp_path / "store"))
    first = store.current()
    wrong = {"anna": "bruno", "bruno": "carla", "carla": "anna"}.get  # older files that teach the wrong names
    same = {r.model: r for r in upkeep.refresh_model(store, arrivals(spark, 2, older=wrong)).collect()}
    # Nine file names, so the newest three are for testing; the page repeated in p007 counts in p000.
    assert same["saved"].test_rows == same["retrained"].test_rows == 200
    assert same["retrained"].train_rows - same["saved"].train_rows == 600
    assert same["saved"].kept and not same["retrained"].kept and store.current() == first
    moved = {r.model: r for r in upkeep.refresh_model(store, arrivals(spark, 3, shift=3.0)).collect()}
    assert moved["retrained"].accuracy > moved["saved"].accuracy
    assert moved["retrained"].kept and not moved["saved"].kept and store.current() != first
    assert store.training(store.current()).count() == moved["retrained"].train_rows
    assert store.training(first).count() == moved["saved"].train_rows
    nothing = {r.model: r for r in upkeep.refresh_model(store, arrivals(spark, 3).where("false")).collect()}
    assert [(r.test_rows, r.accuracy, r.kept) for r in (nothing["saved"], nothing["retrained"])] == [(0, None, True), (0, None, False)]


def test_a_model_saved_but_not_switched_to_is_not_used(spark, folder, tmp_path):
    root = str(tmp_path / "store")
    with pytest.raises(LookupError):
        ModelStore(spark, root).current()
    store = upkeep.start_model_store(spark, folder, root)
    first = store.current()
    second = store.add(store.model(first), store.labels(first), store.training(first).limit(1))  # a job that ends here has changed nothing
    assert ModelStore(spark, root).current() == first
    store.use(second)
    assert ModelStore(spark, root).current() == second and store.switches().count() == 2


SEPARATE_JOB = """
import sys
from vellum.session import build_session
from vellum.sources.model_store import ModelStore
spark = build_session("local[2]")
store = ModelStore(spark, sys.argv[1])
store.model(store.current()).transform(spark.read.parquet(sys.argv[2])).select("sample_id", "prediction").write.parquet(sys.argv[3])
"""


def test_a_separate_job_predicts_the_same(spark, folder, tmp_path):
    store = upkeep.start_model_store(spark, folder, str(tmp_path / "store"))
    pages = spark.read.parquet(f"{folder}/page_samples.parquet").dropna().select(*reversed(MEASURES), "sample_id")
    pages.write.parquet(str(tmp_path / "pages"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SEPARATE_JOB, *(str(tmp_path / d) for d in ("store", "pages", "scores"))], check=True, env=os.environ | {"PYTHONPATH": root}, timeout=300)
    here = store.model(store.current()).transform(pages).select("sample_id", "prediction")
    there = spark.read.parquet(str(tmp_path / "scores"))
    assert here.exceptAll(there).isEmpty() and there.count() == pages.count()

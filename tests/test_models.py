"""Models: closed forms against SQL or NumPy, quality floors, save/load, clustering laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sql_results import check_against_sql
from delaykit.functions.columns import FEATURE_COLUMNS
from delaykit.operators import metrics as mt
from delaykit.plans import model_sql as msql
from delaykit.plans import models as md


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return md.build_feature_tables(spark, sf001)


def test_naive_bayes_matches_closed_form(spark, sf001, tables):
    m = md.fit_and_score_classifier(spark, tables, "naive_bayes")
    check_against_sql(m.predictions, sf001, msql.NAIVE_BAYES_CLASSIFIER_SQL)


def test_isotonic_matches_closed_form(spark, sf001, tables):
    m = md.fit_and_score_regressor(spark, tables, "isotonic")
    check_against_sql(m.predictions, sf001, msql.ISOTONIC_REGRESSION_DELAY_SQL, digits=6)


def test_linear_regression_matches_least_squares(spark, tables):
    m = md.fit_and_score_regressor(spark, tables, "linear")
    fit_rows = md.regression_rows(tables.training).select(*FEATURE_COLUMNS, "label").toPandas()
    x = np.column_stack([np.ones(len(fit_rows)), fit_rows[FEATURE_COLUMNS].to_numpy(dtype=float)])
    coef, *_ = np.linalg.lstsq(x, fit_rows["label"].to_numpy(dtype=float), rcond=None)
    scored = (md.regression_rows(tables.scoring).select("record_id", "review_id", *FEATURE_COLUMNS)
              .join(m.predictions, ["record_id", "review_id"]).toPandas())
    xs = np.column_stack([np.ones(len(scored)), scored[FEATURE_COLUMNS].to_numpy(dtype=float)])
    np.testing.assert_allclose(scored["prediction"].to_numpy(), xs @ coef, rtol=1e-6, atol=1e-6)


def test_regression_on_components(spark, tables):
    m = md.fit_and_score_regressor(spark, tables, "linear", pca_k=6)
    fit_rows = md.regression_rows(tables.training).select(*FEATURE_COLUMNS, "label").toPandas()
    x = fit_rows[FEATURE_COLUMNS].to_numpy(dtype=float)
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :6]
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x @ axes]), fit_rows["label"].to_numpy(dtype=float), rcond=None)
    rows = md.regression_rows(tables.scoring)
    scored = rows.select("record_id", "review_id", *FEATURE_COLUMNS).join(m.predictions, ["record_id", "review_id"]).toPandas()
    expected = np.column_stack([np.ones(len(scored)), scored[FEATURE_COLUMNS].to_numpy(dtype=float) @ axes]) @ coef
    np.testing.assert_allclose(scored["prediction"].to_numpy(), expected, rtol=1e-5, atol=1e-5)
    loaded = md.score(PipelineModel.load(m.path), rows)
    assert loaded.exceptAll(m.predictions).count() == 0


def test_forest_depth_is_chosen_and_saved(spark, tables, tmp_path):
    rows = md.balanced_rows(tables.training)
    found = md.tune_forest(spark, rows, depths=(3, 1), folds=2, folder=f"{tmp_path}/tuned").orderBy("max_depth").collect()
    assert [(r.max_depth, r.n_scored) for r in found] == [(1, rows.count()), (3, rows.count())]
    best = [r for r in found if r.chosen]
    assert len(best) == 1 and best[0].accuracy == max(r.accuracy for r in found)
    assert PipelineModel.load(f"{tmp_path}/tuned/model").stages[-1].getMaxDepth() == best[0].max_depth


def test_random_forest_classifier_quality_and_shape(spark, tables):
    m = md.fit_and_score_classifier(spark, tables, "random_forest")
    scored = md.complete_rows(tables.scoring).count()
    assert m.predictions.count() == scored
    assert m.predictions.select("record_id", "review_id").distinct().count() == scored
    assert mt.balanced_accuracy(m.predictions) >= 0.55


def test_unknown_estimators_are_rejected():
    with pytest.raises(ValueError):
        md.make_classifier("logistic")
    with pytest.raises(ValueError):
        md.make_regressor("ridge")
    with pytest.raises(ValueError):
        md.classifier_pipeline("naive_bayes", pca_k=6)


def test_round_trip(spark, sf001):
    out = md.model_round_trip(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_train_and_score_classifier(spark, tables):
    trained = md.train_classifier_job(spark, tables, "random_forest")
    holdout = trained.predictions
    split = spark.read.parquet(trained.path.rsplit("/", 1)[0] + "/split")
    per_label = {r.label: (r.h, r.n) for r in split.groupBy("label").agg(
        F.sum((F.col("split") == "holdout").cast("int")).alias("h"), F.count("*").alias("n")).collect()}
    for h, n in per_label.values():
        assert abs(h / n - 0.3) <= 0.02
    fit_ids = split.where("split = 'fit'").select("record_id", "review_id")
    assert holdout.join(fit_ids, ["record_id", "review_id"]).count() == 0
    assert mt.accuracy(mt.confusion_counts(holdout)).first().accuracy >= 0.55
    scored = md.score_classifier_job(spark, tables, trained.path, "random_forest")
    assert scored.predictions.count() == md.complete_rows(tables.scoring).count()
    metrics = {r.metric for r in scored.report.collect()}
    assert {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "precision"} <= metrics


def test_pca_projection_matches_numpy(spark, tables):
    proj = md.pca_projection_of(tables.training).orderBy("record_id", "review_id").toPandas()
    rows = (md.complete_rows(tables.training).orderBy("record_id", "review_id")
            .select(*FEATURE_COLUMNS).toPandas().to_numpy(dtype=float))
    cov = np.cov(rows, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    axes = vecs[:, np.argsort(vals)[::-1][:6]]
    expected = rows @ axes
    got = np.vstack(proj["pca"].to_numpy())
    for j in range(6):
        sign = np.sign(np.dot(got[:, j], expected[:, j])) or 1.0
        np.testing.assert_allclose(got[:, j] * sign, expected[:, j], rtol=1e-5, atol=1e-5 * np.abs(expected[:, j]).max())


def test_kmeans_laws(spark, tables):
    vectors = md.feature_vectors_of(tables.training)
    out = md.kmeans_clusters(spark, vectors).join(vectors, ["record_id", "review_id"]).toPandas()
    centres = {tuple(c) for c in out["centre"]}
    assert len(centres) == 3
    c = np.array(sorted(centres))
    x = np.vstack(out["features"].to_numpy())
    own = np.vstack(out["centre"].to_numpy())
    d_own = ((x - own) ** 2).sum(axis=1)
    d_best = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1)
    assert np.all(d_own <= d_best + 1e-6 * (1 + d_best))
    assert d_own.sum() <= ((x - x.mean(axis=0)) ** 2).sum()


def test_tasks_of_a_fit_read_a_bounded_number_of_rows(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id AS record_id", "1 AS review_id", "id % 2 AS label", "pmod(hash(id), 97) AS x", "id % 7 AS y")
    forest = md.make_classifier("random_forest", numTrees=3, maxDepth=3)
    pipeline, seen, fit = md.model_pipeline(forest, columns=["x", "y"]), [], Pipeline.fit

    def watched(self, data, params=None):
        seen.append((data.rdd.getNumPartitions(), (params or {}).get(forest.cacheNodeIds, True)))
        return fit(self, data, params)

    monkeypatch.setattr(Pipeline, "fit", watched)
    md.fit(pipeline, rows)
    monkeypatch.setattr(md, "TASK_ROWS", 25)
    monkeypatch.setattr(md, "NODE_ID_ROWS", 1)
    model = md.fit(pipeline, rows)
    cores = spark.sparkContext.defaultParallelism
    assert seen == [(max(4, cores), True), (max(40, cores), False)]
    assert model.stages[-1].getNumTrees == 3


def test_tasks_of_a_clustering_read_a_bounded_number_of_rows(spark, monkeypatch):
    rows = spark.range(0, 600, 1, 2).selectExpr("id AS record_id", "1 AS review_id", "array(double(id % 3) * 100, double(id % 7)) AS features")
    seen, fit = [], Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, data, params=None: seen.append(data.rdd.getNumPartitions()) or fit(self, data, params))
    monkeypatch.setattr(md, "TASK_ROWS", 15)
    assert md.kmeans_clusters(spark, rows).count() == 600
    assert seen == [max(40, spark.sparkContext.defaultParallelism)]


def test_trees_grow_on_many_rows_in_order(spark, monkeypatch):
    rows = spark.range(0, 400, 1, 4).selectExpr("id AS record_id", "1 AS review_id", "id % 2 AS label", "pmod(hash(id), 5) AS carrier_id",
                                                "pmod(hash(id, 1), 9) AS origin_id")
    forest = md.make_classifier("random_forest", numTrees=3, maxDepth=3)
    pipeline, seen, fit = md.model_pipeline(forest, columns=["carrier_id", "origin_id"]), [], Pipeline.fit

    def watched(self, data, params=None):
        seen.append(data.select("carrier_id", "origin_id").rdd.glom().collect())
        return fit(self, data, params)

    monkeypatch.setattr(Pipeline, "fit", watched)
    monkeypatch.setattr(md, "ORDERED_ROWS", 400)
    md.fit(pipeline, rows)
    assert all(task == sorted(task) for task in seen[0])
    assert sorted(r for task in seen[0] for r in task) == sorted(rows.select("carrier_id", "origin_id").collect())


def test_depth_is_chosen_on_ordered_rows(spark, tables, tmp_path, monkeypatch):
    seen, fit = [], md.CrossValidator.fit
    monkeypatch.setattr(md.CrossValidator, "fit", lambda self, data: seen.append(data.select(*md.ROW_ORDER).rdd.glom().collect()) or fit(self, data))
    monkeypatch.setattr(md, "ORDERED_ROWS", 1)
    found = md.tune_forest(spark, md.balanced_rows(tables.training), depths=(1,), folds=2, folder=f"{tmp_path}/tuned").first()
    assert found.chosen and found.n_scored == sum(map(len, seen[0]))
    assert all(task == sorted(task) for task in seen[0])

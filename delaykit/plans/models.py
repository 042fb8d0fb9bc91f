"""Model jobs: fit, save, load, score and report classifiers and regressors.

Each model is a ``pyspark.ml`` Pipeline: a VectorAssembler over the twelve
features in slot order, optionally a PCA stage, then the estimator. Saving
the pipeline keeps the feature assembly (and projection) with the model, so
scoring assembles features exactly as fitting did.

Fit rows are read from stored feature tables and cached for the iterative
estimators, then released.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaykit.functions.columns import FEATURE_COLUMNS, features_array, no_null
from delaykit.functions.hashing import seeded_hash
from delaykit.operators import metrics as mt
from delaykit.operators import sampling as sp
from delaykit.plans.feature_jobs import FeatureTables, build_feature_tables, training_tables
from delaykit.session import new_folder
from delaykit.sources.tables import bounded_broadcast, spread, write_parquet

SEED = 42
IDS = ["record_id", "review_id"]

CLASSIFIERS = ["random_forest", "perceptron", "naive_bayes", "boosted_trees", "linear_svm"]
REGRESSORS = ["linear", "isotonic", "random_forest"]

#: Rows to fit on that one task reads at most, about.
TASK_ROWS = 500_000
#: Up to so many rows for each core, a forest keeps the node of every row in every tree (over 1 kB a row) and needn't look it up.
NODE_ID_ROWS = 400_000
#: From so many rows on, trees are grown on ordered rows.
ORDERED_ROWS = 200_000
#: The order: most other features follow from a flight's carrier and origin.
ROW_ORDER = ["carrier_id", "origin_id", "month", "dest_id"]


# ---------------------------------------------------------------- estimators

def make_classifier(name: str, n_features: int = len(FEATURE_COLUMNS), features_col: str = "features",
                    seed: int = SEED, **overrides):
    """A classifier by name, with the application's settings."""
    if name == "random_forest":
        params = dict(numTrees=65, maxDepth=12, subsamplingRate=0.9, minInstancesPerNode=3, seed=seed,
                      maxMemoryInMB=1024, cacheNodeIds=True)
        params.update(overrides)
        return RandomForestClassifier(featuresCol=features_col, labelCol="label", **params)
    if name == "perceptron":
        params = dict(layers=[n_features, 20, 10, 6, 2], maxIter=280, tol=1e-7, seed=seed, blockSize=1024)
        params.update(overrides)
        return MultilayerPerceptronClassifier(featuresCol=features_col, labelCol="label", **params)
    if name == "naive_bayes":
        params = dict(modelType="multinomial", smoothing=1.0)
        params.update(overrides)
        return NaiveBayes(featuresCol=features_col, labelCol="label", **params)
    if name == "boosted_trees":
        params = dict(maxIter=20, maxDepth=5, stepSize=0.1, seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol=features_col, labelCol="label", **params)
    if name == "linear_svm":
        params = dict(maxIter=20, regParam=0.0, fitIntercept=True)
        params.update(overrides)
        return LinearSVC(featuresCol=features_col, labelCol="label", **params)
    raise ValueError(f"unknown classifier {name!r}; choose one of {CLASSIFIERS}")


def make_regressor(name: str, features_col: str = "features", seed: int = SEED, **overrides):
    """A regressor by name; isotonic regression uses slot 0 (month) alone."""
    if name == "linear":
        params = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")
        params.update(overrides)
        return LinearRegression(featuresCol=features_col, labelCol="label", **params)
    if name == "isotonic":
        params = dict(isotonic=True, featureIndex=0, weightCol="weight")
        params.update(overrides)
        return IsotonicRegression(featuresCol=features_col, labelCol="label", **params)
    if name == "random_forest":
        params = dict(numTrees=65, maxDepth=12, subsamplingRate=0.9, minInstancesPerNode=3, seed=seed,
                      maxMemoryInMB=1024, cacheNodeIds=True)
        params.update(overrides)
        return RandomForestRegressor(featuresCol=features_col, labelCol="label", **params)
    raise ValueError(f"unknown regressor {name!r}; choose one of {REGRESSORS}")


def model_pipeline(estimator, pca_k: int | None = None, columns: list[str] | None = None) -> Pipeline:
    """Assembler (+ optional PCA) + estimator as one pipeline."""
    columns = columns or FEATURE_COLUMNS
    stages = [VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="error")]
    if pca_k:
        stages.append(PCA(k=pca_k, inputCol="raw_features", outputCol="features"))
    else:
        stages[0].setOutputCol("features")
    return Pipeline(stages=stages + [estimator])


def classifier_pipeline(name: str, pca_k: int | None = None, **overrides) -> Pipeline:
    """Pipeline for a named classifier. Naive Bayes after PCA is refused:
    projected values can be negative, which multinomial Bayes cannot take."""
    if pca_k and name == "naive_bayes":
        raise ValueError("naive Bayes cannot follow PCA: projections may be negative")
    width = pca_k or len(FEATURE_COLUMNS)
    return model_pipeline(make_classifier(name, n_features=width, **overrides), pca_k)


def regressor_pipeline(name: str, pca_k: int | None = None, **overrides) -> Pipeline:
    """Pipeline for a named regressor. Isotonic regression after PCA is refused: it uses month alone."""
    if pca_k and name == "isotonic":
        raise ValueError("isotonic regression cannot follow PCA: it uses month alone")
    return model_pipeline(make_regressor(name, **overrides), pca_k)


# ---------------------------------------------------------------- row sets

def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with no NULL among the twelve features."""
    return features.where(no_null(FEATURE_COLUMNS))


def non_negative_rows(features: DataFrame) -> DataFrame:
    """Rows whose twelve features are all >= 0 (multinomial Bayes needs counts-like values)."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & (F.col(c) >= 0)
    return features.where(cond)


def regression_rows(features: DataFrame) -> DataFrame:
    """Complete feature rows with a known arrival delay, the target as ``label``."""
    return (complete_rows(features).where(F.col("arr_delay").isNotNull())
            .withColumn("label", F.col("arr_delay")))


def balanced_rows(features: DataFrame, seed: int = SEED) -> DataFrame:
    """All disrupted complete rows plus as many on-time rows, by seeded hash."""
    return sp.balance_by_undersampling(complete_rows(features), seed=seed, keys=IDS)


def for_classifier(name: str, rows: DataFrame) -> DataFrame:
    return non_negative_rows(rows) if name == "naive_bayes" else rows


def for_regressor(name: str, rows: DataFrame) -> DataFrame:
    """The rows a regressor is fitted on.

    Isotonic regression sees month alone, so the mean delay of each month,
    weighted by its rows, gives the same function from twelve rows.
    """
    if name != "isotonic":
        return rows
    months = rows.groupBy("month").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return months.select("*", *(F.lit(0.0).alias(c) for c in FEATURE_COLUMNS if c != "month"))


def fit_tasks(spark: SparkSession, n_rows: int) -> int:
    """Tasks to fit ``n_rows`` with: one for each core, or more where they would read more than TASK_ROWS each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def keeps_node_ids(spark: SparkSession, n_rows: int) -> bool:
    """Whether memory should hold the nodes of ``n_rows`` rows while a forest grows; the forest is the same either way."""
    return n_rows <= NODE_ID_ROWS * spark.sparkContext.defaultParallelism


def ordered_for_trees(rows: DataFrame, n_rows: int) -> DataFrame:
    """Many rows with similar flights next to each other in each task.

    Such rows fall into the same nodes of deep trees, so the counts that they
    add to are still in the processor's cache. No row changes its task.
    """
    order = [c for c in ROW_ORDER if c in rows.columns]
    return rows.sortWithinPartitions(*order) if order and n_rows >= ORDERED_ROWS else rows


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit with the rows spread over the cores and cached for the iterative
    passes, then release them. Row keys are no input of a model and stay out."""
    spark, n_rows = rows.sparkSession, rows.count()
    trees = [stage for stage in pipeline.getStages() if stage.hasParam("cacheNodeIds")]
    changed = {} if keeps_node_ids(spark, n_rows) else {stage.cacheNodeIds: False for stage in trees}
    dealt = spread(rows.drop(*IDS, "date_origin_id"), fit_tasks(spark, n_rows))
    cached = (ordered_for_trees(dealt, n_rows) if trees else dealt).cache()
    try:
        return pipeline.fit(cached, changed)
    finally:
        cached.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """ids, label and prediction for each row."""
    return model.transform(rows).select(*IDS, F.col("label").cast("double").alias("label"),
                                        F.col("prediction").cast("double").alias("prediction"))


# ---------------------------------------------------------------- jobs

@dataclass
class TrainedModel:
    name: str
    path: str
    predictions: DataFrame
    report: DataFrame


def train_classifier_job(spark: SparkSession, tables: FeatureTables, name: str = "random_forest",
                         folder: str | None = None, pca_k: int | None = None,
                         seed: int = SEED, **overrides) -> TrainedModel:
    """Balance, split each class 70/30, fit, save, and report on the holdout."""
    pipeline = classifier_pipeline(name, pca_k, **overrides)
    folder = folder or new_folder(spark, f"classifier-{name}")
    balanced = write_parquet(balanced_rows(tables.training, seed), f"{folder}/balanced")
    split = write_parquet(sp.stratified_split(balanced), f"{folder}/split")
    model = fit(pipeline, for_classifier(name, split.where(F.col("split") == "fit")))
    model.write().save(f"{folder}/model")
    predictions = write_parquet(score(model, for_classifier(name, split.where(F.col("split") == "holdout"))),
                                f"{folder}/holdout_predictions")
    report = write_parquet(mt.classification_report(name, predictions), f"{folder}/metrics")
    return TrainedModel(name, f"{folder}/model", predictions, report)


def score_classifier_job(spark: SparkSession, tables: FeatureTables, model_path: str, name: str,
                         folder: str | None = None) -> TrainedModel:
    """Load a saved classifier, score every complete scoring row, report metrics."""
    folder = folder or new_folder(spark, f"scored-{name}")
    model = PipelineModel.load(model_path)
    rows = for_classifier(name, complete_rows(tables.scoring))
    predictions = write_parquet(score(model, rows), f"{folder}/predictions")
    report = write_parquet(mt.classification_report(name, predictions), f"{folder}/metrics")
    return TrainedModel(name, model_path, predictions, report)


def train_regressor_job(spark: SparkSession, tables: FeatureTables, name: str = "linear",
                        folder: str | None = None, pca_k: int | None = None, seed: int = 11,
                        **overrides) -> TrainedModel:
    """Split target rows 70/30, fit, save, and report holdout RMSE."""
    pipeline = regressor_pipeline(name, pca_k, **overrides)
    folder = folder or new_folder(spark, f"regressor-{name}")
    split = write_parquet(sp.holdout_split(regression_rows(tables.training), 0.3, seed, IDS),
                          f"{folder}/split")
    model = fit(pipeline, for_regressor(name, split.where(F.col("split") == "fit")))
    model.write().save(f"{folder}/model")
    predictions = write_parquet(score(model, split.where(F.col("split") == "holdout")),
                                f"{folder}/holdout_predictions")
    report = write_parquet(mt.regression_report(name, predictions), f"{folder}/metrics")
    return TrainedModel(name, f"{folder}/model", predictions, report)


def score_regressor_job(spark: SparkSession, tables: FeatureTables, model_path: str, name: str,
                        folder: str | None = None) -> TrainedModel:
    """Load a saved regressor and score scoring rows with a known delay; report RMSE."""
    folder = folder or new_folder(spark, f"scored-{name}")
    model = PipelineModel.load(model_path)
    predictions = write_parquet(score(model, regression_rows(tables.scoring)), f"{folder}/predictions")
    report = write_parquet(mt.regression_report(name, predictions), f"{folder}/metrics")
    return TrainedModel(name, model_path, predictions, report)


def fit_and_score_classifier(spark: SparkSession, tables: FeatureTables, name: str,
                             folder: str | None = None, pca_k: int | None = None,
                             fit_rows: DataFrame | None = None, **overrides) -> TrainedModel:
    """Fit on the whole balanced training set (no holdout), save, score the scoring rows."""
    folder = folder or new_folder(spark, f"model-{name}")
    pipeline = classifier_pipeline(name, pca_k, **overrides)
    if fit_rows is None:
        fit_rows = write_parquet(balanced_rows(tables.training), f"{folder}/balanced")
    model = fit(pipeline, for_classifier(name, fit_rows))
    model.write().save(f"{folder}/model")
    rows = for_classifier(name, complete_rows(tables.scoring))
    predictions = write_parquet(score(model, rows), f"{folder}/predictions")
    report = mt.classification_report(name, predictions)
    return TrainedModel(name, f"{folder}/model", predictions, report)


def fit_and_score_regressor(spark: SparkSession, tables: FeatureTables, name: str,
                            folder: str | None = None, pca_k: int | None = None, **overrides) -> TrainedModel:
    """Fit on all training rows with a target, save, score scoring rows with a target, report RMSE."""
    folder = folder or new_folder(spark, f"model-{name}")
    model = fit(regressor_pipeline(name, pca_k, **overrides), for_regressor(name, regression_rows(tables.training)))
    model.write().save(f"{folder}/model")
    predictions = write_parquet(score(model, regression_rows(tables.scoring)), f"{folder}/predictions")
    report = write_parquet(mt.regression_report(name, predictions), f"{folder}/metrics")
    return TrainedModel(name, f"{folder}/model", predictions, report)


FOREST_DEPTHS = (5, 8, 12)


def tune_forest(spark: SparkSession, rows: DataFrame, depths: tuple[int, ...] = FOREST_DEPTHS, folds: int = 3,
                seed: int = SEED, folder: str | None = None) -> DataFrame:
    """Choose the depth of the random forest by cross-validation, then fit and save the best one on all rows.

    One row for each depth: max_depth, n_scored, accuracy (mean over the folds)
    and chosen. Of equally good depths the smallest is chosen. A row's fold
    depends on the seed and its ids alone.
    """
    folder = folder or new_folder(spark, "forest-tuning")
    forest = make_classifier("random_forest")
    search = CrossValidator(
        estimator=model_pipeline(forest), estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, sorted(depths)).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), numFolds=folds, foldCol="fold")
    fold = F.pmod(seeded_hash(seed, *IDS), F.lit(folds)).cast("int")
    dealt = write_parquet(spread(rows.select("label", *FEATURE_COLUMNS, fold.alias("fold"))), f"{folder}/folds")
    n_scored = dealt.count()
    found = search.fit(ordered_for_trees(dealt, n_scored))
    found.bestModel.write().save(f"{folder}/model")
    best = max(found.avgMetrics)
    chosen = found.avgMetrics.index(best)
    result = [(d, n_scored, float(a), i == chosen) for i, (d, a) in enumerate(zip(sorted(depths), found.avgMetrics))]
    return write_parquet(spark.createDataFrame(
        result, "max_depth int, n_scored bigint, accuracy double, chosen boolean").coalesce(1), f"{folder}/accuracy")


# ---------------------------------------------------------------- query functions

def _tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    return build_feature_tables(spark, data_dir, with_rejects=False)


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on the balanced set, scoring every complete scoring row."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "random_forest").predictions


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (12-20-10-6-2) on unscaled features."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "perceptron").predictions


def naive_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes; rows with a negative feature are left out."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "naive_bayes").predictions


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: 20 rounds of depth 5."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "boosted_trees").predictions


def linear_svc_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM, 20 iterations, no regularisation, unscaled features."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "linear_svm").predictions


def linear_regression_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares arrival delay on the twelve features."""
    return fit_and_score_regressor(spark, _tables(spark, data_dir), "linear").predictions


def isotonic_regression_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing arrival delay as a function of month."""
    return fit_and_score_regressor(spark, _tables(spark, data_dir), "isotonic").predictions


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of arrival delay."""
    return fit_and_score_regressor(spark, _tables(spark, data_dir), "random_forest").predictions


def train_classifier(spark: SparkSession, data_dir: str, name: str = "random_forest") -> DataFrame:
    """Holdout predictions of a classifier trained on 70% of each balanced class."""
    return train_classifier_job(spark, _tables(spark, data_dir), name).predictions


def score_classifier(spark: SparkSession, data_dir: str, name: str = "random_forest") -> DataFrame:
    """Train and save a classifier, then load it and score every complete 2019 row."""
    tables = _tables(spark, data_dir)
    trained = train_classifier_job(spark, tables, name)
    return score_classifier_job(spark, tables, trained.path, name).predictions


def train_regressor(spark: SparkSession, data_dir: str, name: str = "linear") -> DataFrame:
    """Holdout predictions of a regressor trained on 70% of the target rows."""
    return train_regressor_job(spark, _tables(spark, data_dir), name).predictions


def score_regressor(spark: SparkSession, data_dir: str, name: str = "linear") -> DataFrame:
    """Train and save a regressor, then load it and score 2019 rows with a target."""
    tables = _tables(spark, data_dir)
    trained = train_regressor_job(spark, tables, name)
    return score_regressor_job(spark, tables, trained.path, name).predictions


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions before saving and after loading the saved pipeline."""
    tables = _tables(spark, data_dir)
    folder = new_folder(spark, "round-trip")
    fit_rows = for_classifier("naive_bayes", write_parquet(balanced_rows(tables.training), f"{folder}/balanced"))
    model = fit(classifier_pipeline("naive_bayes"), fit_rows)
    model.write().save(f"{folder}/model")
    rows = for_classifier("naive_bayes", complete_rows(tables.scoring))
    before = write_parquet(score(model, rows), f"{folder}/before")
    loaded = PipelineModel.load(f"{folder}/model")
    after = score(loaded, rows).select(*IDS, F.col("prediction").alias("prediction_after"))
    return (before.withColumnRenamed("prediction", "prediction_before")
            .join(after, IDS, "inner")
            .select(*IDS, "label", "prediction_before", "prediction_after"))


SUITE_CLASSIFIERS = ["random_forest", "perceptron", "naive_bayes"]
SUITE_REGRESSORS = ["linear", "isotonic", "random_forest"]


def model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features once, fit three classifiers and three regressors, score 2019,
    and write one long metrics table."""
    tables = _tables(spark, data_dir)
    folder = new_folder(spark, "suite")
    balanced = write_parquet(balanced_rows(tables.training), f"{folder}/balanced")
    reports = []
    for name in SUITE_CLASSIFIERS:
        m = fit_and_score_classifier(spark, tables, name, f"{folder}/{name}_classifier", fit_rows=balanced)
        reports.append(m.report)
    for name in SUITE_REGRESSORS:
        m = fit_and_score_regressor(spark, tables, name, f"{folder}/{name}_regressor")
        reports.append(m.report.withColumn(
            "model", F.lit("random_forest_regressor" if name == "random_forest" else name)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return write_parquet(out.coalesce(1), f"{folder}/metrics")


# ---------------------------------------------------------------- clustering and projection

def kmeans_clusters(spark: SparkSession, vectors: DataFrame, k: int = 3, max_iter: int = 5,
                    seed: int = SEED, folder: str | None = None) -> DataFrame:
    """k-means over ``features`` (array<double>); adds cluster and its centre.

    Centres and training cost are written to ``folder`` as a small report.
    """
    folder = folder or new_folder(spark, "kmeans")
    rows = vectors.withColumn("fv", array_to_vector("features"))
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="fv", predictionCol="cluster",
                distanceMeasure="euclidean")
    model = fit(Pipeline(stages=[km]), rows)
    km_model = model.stages[0]
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(km_model.clusterCenters())],
        "cluster int, centre array<double>")
    cost = km_model.summary.trainingCost
    centres.withColumn("training_cost", F.lit(float(cost))).coalesce(1).write.parquet(f"{folder}/centres")
    assigned = model.transform(rows).select(*IDS, F.col("cluster").cast("int").alias("cluster"))
    return assigned.join(bounded_broadcast(centres), "cluster").select(*IDS, "cluster", "centre")


def feature_vectors_of(features: DataFrame) -> DataFrame:
    """ids, label and the twelve features as array<double>, complete rows only."""
    return complete_rows(features).select(*IDS, "label", features_array().alias("features"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve features per complete training row, packed in slot order."""
    return feature_vectors_of(training_tables(spark, data_dir).training)


def kmeans_flight_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of training feature vectors, each row with its centre."""
    return kmeans_clusters(spark, feature_vectors_of(training_tables(spark, data_dir).training))


def pca_fit(rows: DataFrame, k: int = 6) -> PipelineModel:
    """Assembler + PCA fitted on complete feature rows."""
    return fit(model_pipeline_pca_only(k), rows)


def model_pipeline_pca_only(k: int) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
                            PCA(k=k, inputCol="raw_features", outputCol="pca_vector")])


def pca_projection_of(features: DataFrame, k: int = 6) -> DataFrame:
    rows = complete_rows(features)
    model = pca_fit(rows, k)
    return model.transform(rows).select(*IDS, "label", vector_to_array("pca_vector").alias("pca"))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows projected on the six leading principal axes (uncentred values)."""
    return pca_projection_of(training_tables(spark, data_dir).training)


def pca_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on six principal components; the projection is saved in the model."""
    return fit_and_score_classifier(spark, _tables(spark, data_dir), "random_forest", pca_k=6).predictions


def pca_regressor(spark: SparkSession, data_dir: str, name: str = "linear", k: int = 6) -> DataFrame:
    """Arrival delay from k principal components; the projection is saved in the model."""
    return fit_and_score_regressor(spark, _tables(spark, data_dir), name, pca_k=k).predictions


def forest_tuning(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = FOREST_DEPTHS) -> DataFrame:
    """Accuracy of each forest depth on the balanced training set, and the depth that was chosen."""
    return tune_forest(spark, balanced_rows(training_tables(spark, data_dir).training), depths)


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and labels of the undersampled training set."""
    return balanced_rows(training_tables(spark, data_dir).training).select(*IDS, "label")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label and the minority label."""
    return sp.class_counts(training_tables(spark, data_dir).training)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the regression rows."""
    rows = regression_rows(training_tables(spark, data_dir).training)
    return sp.holdout_split(rows, 0.3, 11, IDS).select(*IDS, "split")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split within each class of the balanced set, one seed per class."""
    tables = training_tables(spark, data_dir)
    folder = new_folder(spark, "stratified")
    balanced = write_parquet(balanced_rows(tables.training), f"{folder}/balanced")
    return sp.stratified_split(balanced).select(*IDS, "label", "split")

"""Modelling jobs: walk-forward training, saved models, scoring, explanation, backtest.

The feature table is computed once per job and checkpointed to the shared
folder, so the many passes of tree training read it back instead of
recomputing the indicator windows.  The driver only holds fold dates,
per-fold scaler statistics (two numbers per feature) and fitted trees.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import backtest, evaluation, explain, models, splits
from tickwise.plans.features import FEATURES, build_features, feature_table
from tickwise.plans.ingest import _exists
from tickwise.session import checkpoint_dir, checkpointed, work_dir
from tickwise.sources.panel import load_base_panel, read_prices
from tickwise.sources.sinks import write_csv

BUNDLE = "saved_at timestamp, path string, thresholds map<string,double>"


@dataclass(frozen=True)
class Fold:
    """One step of the walk: rows to learn from and rows to predict."""

    number: int
    train: DataFrame
    rows: DataFrame
    train_rows: int


def features_once(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table, materialised in the shared folder to cut its lineage."""
    return checkpointed(feature_table(spark, folder))


def model_store(spark: SparkSession, folder: str) -> str:
    """Where the saved scaler and models for the present prices of a data folder live.

    Jobs share them as long as the prices stay the same; changed prices name
    another folder, so models never outlive the data that they learned from.
    """
    root = spark.conf.get("tickwise.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/tickwise-output"
    prices = read_prices(spark, folder)
    # A sum does not depend on the order of rows and, unlike XOR, counts repeated ones.
    digest = prices.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*prices.columns).cast("decimal(20,0)"))).first()
    key = hashlib.sha1(f"{os.path.abspath(folder)} {digest[0]} {digest[1]}".encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/models-{key}"


def walk_folds(features: DataFrame) -> list[Fold]:
    """The walk-forward folds; a panel too short for any gets one, its first 80% against the rest."""
    dates = splits.time_splits(features).orderBy("fold").collect()
    if dates:
        day = F.col("date")
        return [Fold(d.fold, features.where(day < F.lit(d.val_date)), features.where(day == F.lit(d.val_date)), d.train_rows) for d in dates]
    cut = checkpointed(splits.holdout_split(features))
    train, test = (features.join(cut.where(F.col("split") == s), ["symbol", "date"], "left_semi") for s in ("train", "test"))
    rows = train.count()
    return [Fold(1, checkpointed(train), checkpointed(test), rows)] if rows else []


def fit_fold(name: str, train: DataFrame, most_rounds: int | None = None, patience: int = models.PATIENCE) -> PipelineModel:
    """Fit one model with a scaler and class weight from the same training rows."""
    aggs = [F.count_if(F.col(models.LABEL) == 1).alias("_pos"), F.count_if(F.col(models.LABEL) != 1).alias("_neg")]
    for c in FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m|{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s|{c}")]
    row = train.agg(*aggs).first()
    params = [(c, float(row[f"m|{c}"] or 0.0), float(row[f"s|{c}"] or 1.0)) for c in FEATURES]
    return models.fit(name, train, FEATURES, params, row["_neg"] / max(1, row["_pos"]), most_rounds, patience)


def fit_all(folds: list[Fold], names: list[str], threads: int = 8, **options) -> dict[tuple[int, str], PipelineModel]:
    """Every model on every fold.  A tree is many short jobs, so fits run side by side."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {(f.number, n): pool.submit(fit_fold, n, f.train, **options) for f in folds for n in names}
        return {k: f.result() for k, f in futures.items()}


def walk_forward(
    spark: SparkSession, folds: list[Fold], names: list[str] = models.MODELS, save_to: str | None = None, threads: int = 8, **options
) -> DataFrame:
    """Predictions of every model on every fold's held-back rows; the last fold's models are saved.

    ``options`` are those of ``fit_fold``.
    """
    schema = "model string, fold int, symbol string, date date, prediction double, label int, target_return double"
    out = spark.createDataFrame([], schema)
    for (number, name), fitted in fit_all(folds, names, threads, **options).items():
        fold = next(f for f in folds if f.number == number)
        if save_to and fold is folds[-1]:
            fitted.write().overwrite().save(f"{save_to}/{name}")
        pred = models.predict(name, fitted, fold.rows).select(
            F.lit(name).alias("model"), F.lit(number).cast("int").alias("fold"), "symbol", "date",
            F.col("prediction").cast("double").alias("prediction"),
            F.col(models.LABEL).cast("int").alias("label"), F.col(models.TARGET).alias("target_return"),
        )
        out = out.unionByName(pred)
    return out


def fit_final_models(spark, folder, store: str | None = None, **options):
    """Fit the four models on the last fold's training rows and save them."""
    store = store or model_store(spark, folder)
    folds = walk_folds(features_once(spark, folder))
    if not folds:
        raise ValueError("the panel has no feature rows to learn from")
    last, rows = folds[-1], []
    for (_, name), fitted in fit_all([last], models.MODELS, **options).items():
        fitted.write().overwrite().save(f"{store}/{name}")
        rows.append((name, models.kind(name), int(last.number), int(last.train_rows)))
    return spark.createDataFrame(rows, "model string, kind string, fold int, train_rows long")


def load_models(spark, folder) -> dict[str, PipelineModel]:
    store = model_store(spark, folder)
    if not all(_exists(spark, f"{store}/{m}") for m in models.MODELS):
        fit_final_models(spark, folder, store)
    return {m: PipelineModel.load(f"{store}/{m}") for m in models.MODELS}


def publish_bundle(spark: SparkSession, store: str, path: str, thresholds: dict[str, float]) -> None:
    """Name the folder of a whole set of models, with the classifiers' thresholds, as the one to use.

    Models are saved before; this one row is written last, so a reader finds
    either the earlier set or the new one, never a mixture.
    """
    row = spark.createDataFrame([(path, thresholds)], "path string, thresholds map<string,double>")
    row.select(F.current_timestamp().alias("saved_at"), "path", "thresholds").write.mode("append").parquet(f"{store}/bundles")


def load_bundle(spark: SparkSession, store: str) -> tuple[dict[str, PipelineModel], dict[str, float]] | None:
    """The models and thresholds published last, if any."""
    if not _exists(spark, f"{store}/bundles"):
        return None
    row = spark.read.schema(BUNDLE).parquet(f"{store}/bundles").orderBy(F.desc("saved_at"), F.desc("path")).first()
    return row and ({m: PipelineModel.load(f"{row.path}/{m}") for m in models.MODELS}, row.thresholds)


def score_newest(newest: DataFrame, fitted: dict[str, PipelineModel], thresholds: dict[str, float]) -> DataFrame:
    """What each classifier and the regressor of its preset say about the next trading day."""
    parts = []
    for name in models.CLASSIFIERS:
        rows = models.predict(name, fitted[name], newest).select("symbol", "date", "close", F.col("prediction").alias("probability"))
        change = models.predict(f"{name}_reg", fitted[f"{name}_reg"], newest).select("symbol", F.col("prediction").alias("predicted_return"))
        position = F.when(F.col("probability") >= thresholds[name], 1).otherwise(0).alias("position")
        parts.append(rows.join(change, "symbol").select(F.lit(name).alias("model"), "symbol", "date", "close", "probability", "predicted_return", position))
    return parts[0].unionByName(parts[1])


def next_day_signals(spark, folder):
    """Score each symbol's newest bar with the models of the last modelling run.

    Symbols need 50 bars.  Without a run for the present prices, one is made.
    """
    store = model_store(spark, folder)
    bundle = load_bundle(spark, store)
    if bundle is None:
        train_and_backtest(spark, folder)
        bundle = load_bundle(spark, store)
    newest = checkpointed(build_features(load_base_panel(spark, folder), newest=True))
    return score_newest(newest, *bundle)


def scores(spark, folder) -> DataFrame:
    """Per-row scores of the saved models over the whole feature table."""
    features = features_once(spark, folder)
    fitted = load_models(spark, folder)
    parts = [
        models.predict(m, fitted[m], features).select(F.lit(m).alias("model"), "symbol", "date", F.col("prediction").cast("double").alias("score"))
        for m in models.MODELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_saved_models(spark, folder, out_dir: str | None = None):
    """Score every feature row with the saved models; keep the rows and summarise them."""
    path = out_dir or work_dir(spark, "scores")
    scores(spark, folder).write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    return kept.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"), F.avg("score").alias("mean_score")
    )


def walk_forward_training(spark, folder, out_dir: str | None = None, **options):
    """Out-of-fold predictions of all folds, written keyed by model, fold, symbol and date."""
    features = features_once(spark, folder)
    preds = walk_forward(spark, walk_folds(features), save_to=model_store(spark, folder), **options)
    path = out_dir or work_dir(spark, "oof-predictions")
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def time_splits(spark, folder):
    return splits.time_splits(feature_table(spark, folder))


def holdout_split(spark, folder):
    return splits.holdout_split(feature_table(spark, folder))


def standardize_features(spark, folder):
    ft = feature_table(spark, folder)
    return splits.scaling_params(splits.training_rows(ft, splits.time_splits(ft)), FEATURES)


def class_weights(spark, folder):
    ft = feature_table(spark, folder)
    return splits.class_weights(splits.training_rows(ft, splits.time_splits(ft)))


def feature_importance(spark, folder, k: int = 30):
    fitted = load_models(spark, folder)
    parts = [explain.gain_importance(spark, m, fitted[m], FEATURES, k) for m in models.MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tree_attributions(spark, folder):
    features = features_once(spark, folder)
    fitted = load_models(spark, folder)
    parts = [explain.tree_shap(spark, m, fitted[m], features, FEATURES) for m in models.CLASSIFIERS]
    return parts[0].unionByName(parts[1])


def mean_attribution(spark, folder):
    return explain.mean_abs_attribution(tree_attributions(spark, folder))


def train_and_backtest(spark, folder, out_dir: str | None = None, **options):
    """The whole modelling run, with its report files; returns one summary row per model.

    Folds, four models, out-of-fold evaluation, a long-or-flat backtest of
    each classifier at its best threshold over every feature date (flat where
    no fold predicted), gain importance and tree attributions of the last
    fold's models.  These models and the thresholds are then published for
    ``next_day_signals``.
    """
    out = out_dir or work_dir(spark, "modelling-run")
    features = features_once(spark, folder)
    folds = walk_folds(features)
    store = f"{out}/models"
    preds = walk_forward(spark, folds, save_to=store, **options)
    preds.write.mode("overwrite").parquet(f"{out}/oof_predictions")
    preds = spark.read.parquet(f"{out}/oof_predictions")
    cls = preds.where(F.col("model").isin(models.CLASSIFIERS)).withColumnRenamed("prediction", "score")
    reg = preds.where(F.col("model").isin(models.REGRESSORS)).select(
        "model", "fold", "symbol", "date", F.col("target_return").alias("target"), "prediction"
    )
    write_csv(evaluation.fold_table(cls, reg, models.CLASSIFIERS, models.REGRESSORS), f"{out}/fold_metrics")
    summary = evaluation.oof_summary(cls, reg)
    write_csv(summary, f"{out}/oof_summary")
    thr = evaluation.best_threshold(cls, ["model"])
    every_day = backtest.all_rows_scored(features, cls, models.CLASSIFIERS)
    equity = backtest.portfolio_equity(backtest.strategy_returns(every_day, thr))
    write_csv(equity, f"{out}/daily_backtest")
    risk = backtest.backtest_risk(equity)
    fitted = {m: PipelineModel.load(f"{store}/{m}") for m in models.MODELS} if folds else {}
    if fitted:
        imp = [explain.gain_importance(spark, m, fitted[m], FEATURES, 30) for m in models.MODELS]
        imp_all = imp[0]
        for p in imp[1:]:
            imp_all = imp_all.unionByName(p)
        write_csv(imp_all, f"{out}/feature_importance")
        attr = explain.tree_shap(spark, "balanced", fitted["balanced"], features, FEATURES).unionByName(
            explain.tree_shap(spark, "subsampled", fitted["subsampled"], features, FEATURES)
        )
        attr.write.mode("overwrite").parquet(f"{out}/attributions")
        write_csv(explain.mean_abs_attribution(spark.read.parquet(f"{out}/attributions")), f"{out}/mean_attribution")
        publish_bundle(spark, model_store(spark, folder), store, {r.model: r.best_threshold for r in thr.collect()})
    return summary.join(risk, "model", "left").withColumn("run_dir", F.lit(out))

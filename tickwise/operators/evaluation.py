"""Classifier and regressor evaluation on long score tables.

Inputs are long tables: ``(model, fold, label, score)`` for classifiers and
``(model, fold, target, prediction)`` for regressors, plus any grouping
columns.  Every metric is an aggregate, so any scores - fitted models or
formulas - can be evaluated without training anything.

Rank metrics (AUC, ROC, average precision) need, for each distinct score,
the positives and negatives at or above it.  That running count is computed
without a global sort: scores are first counted per distinct value, the
value range of each group is cut into equal-width buckets, bucket totals
(a table of groups x buckets rows) give each bucket's offset, and a window
inside each bucket finishes the count.  No task ever holds more than one
bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import THRESHOLD_STEP, THRESHOLDS, safe_div, spread_join

NULL_GROUP = -2147483648
BUCKETS = 1024


def pooled(scores: DataFrame, fold: str = "fold") -> DataFrame:
    """The scores once per fold and once more with a NULL fold (all folds pooled)."""
    return scores.unionByName(scores.withColumn(fold, F.lit(None).cast(scores.schema[fold].dataType)))


def _fill(df: DataFrame, by: list[str]) -> DataFrame:
    """Replace NULL group keys by a sentinel so that joins on them match."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(NULL_GROUP).cast(df.schema[c].dataType)) for c in by if c != "model"})


def _unfill(df: DataFrame, by: list[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != NULL_GROUP, F.col(c)) for c in by if c != "model"})


def score_counts(scores: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scores.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def running_counts(counts: DataFrame, by: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Add cp, cn (positives and negatives with score >= this one) and totals P, N."""
    c = _fill(counts, by)
    rng = c.groupBy(*by).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    c = spread_join(c, rng, by)
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col("score") - F.col("_lo")) / width * F.lit(buckets)), F.lit(buckets - 1))).otherwise(F.lit(0))
    # Bucket index in descending score order.
    c = c.withColumn("_bk", (F.lit(buckets - 1) - b).cast("int")).drop("_lo", "_hi")
    tot = c.groupBy(*by, "_bk").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    tot = tot.select(
        *by, "_bk",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*by, "_bk").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumns({"_ip": F.sum("pos").over(inside), "_in": F.sum("neg").over(inside)})
    out = c.join(tot, [*by, "_bk"])
    out = out.select(
        *by, "score", "pos", "neg",
        (F.col("_op") + F.col("_ip")).alias("cp"), (F.col("_on") + F.col("_in")).alias("cn"),
        F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"),
    )
    return _unfill(out, by)


def roc_auc(scores: DataFrame, by: list[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    rc = running_counts(score_counts(scores, by), by)
    contrib = F.col("pos") * ((F.col("N") - F.col("cn")).cast("double") + F.lit(0.5) * F.col("neg"))
    agg = rc.groupBy(*by).agg(F.sum(contrib).alias("_s"), F.first("P").alias("positives"), F.first("N").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_s") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, auc.alias("auc"), "positives", "negatives")


def roc_curve(scores: DataFrame, by: list[str]) -> DataFrame:
    """One point per distinct score (rates at score >= t) plus the origin."""
    rc = running_counts(score_counts(scores, by), by)
    pts = rc.select(
        *by, F.col("score").alias("threshold"),
        safe_div(F.col("cn").cast("double"), F.col("N")).alias("fpr"),
        safe_div(F.col("cp").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = rc.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(pts)


def average_precision(scores: DataFrame, by: list[str]) -> DataFrame:
    """Step-wise AP: sum over descending distinct scores of (R_i - R_{i-1}) P_i."""
    rc = running_counts(score_counts(scores, by), by)
    term = F.col("pos") / F.col("P") * (F.col("cp") / (F.col("cp") + F.col("cn")))
    agg = rc.groupBy(*by).agg(F.sum(term).alias("_ap"), F.first("P").alias("_P"))
    return agg.select(*by, F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def _grid_index(score: Column) -> Column:
    """Number of grid thresholds t_i <= score, 0..81, with the grid's own doubles."""
    guess = F.floor((score - F.lit(0.1)) / F.lit(THRESHOLD_STEP)) + F.lit(1)
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(len(THRESHOLDS))).cast("int")

    def t(i: Column) -> Column:
        return i.cast("double") * F.lit(THRESHOLD_STEP) + F.lit(0.1)

    # Correct a guess that is one off because of rounding.
    fixed = (
        F.when((guess > 0) & (t(guess - 1) > score), guess - 1)
        .when((guess < len(THRESHOLDS)) & (t(guess) <= score), guess + 1)
        .otherwise(guess)
    )
    return fixed


def best_threshold(scores: DataFrame, by: list[str]) -> DataFrame:
    """Threshold of the 81-point grid with the highest F1; lowest wins ties; 0.5 if all are 0.

    Each row is counted once under the number of grid points it reaches;
    running sums over that index on the small (groups x 82) table then give
    the confusion counts at every threshold.
    """
    s = _fill(scores.where(F.col("score").isNotNull() & F.col("label").isNotNull()), by)
    per = s.groupBy(*by, _grid_index(F.col("score")).alias("_k")).agg(
        F.count_if(F.col("label") == 1).alias("_p"), F.count_if(F.col("label") != 1).alias("_n")
    )
    grid = per.select(*by).distinct().withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(len(THRESHOLDS)))))
    g = grid.join(per, [*by, "_k"], "left").fillna(0, ["_p", "_n"])
    upto = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    g = g.select(
        *by, "_k",
        F.sum("_p").over(upto).alias("_cp"), F.sum("_n").over(upto).alias("_cn"),
        F.sum("_p").over(whole).alias("_P"), F.sum("_n").over(whole).alias("_N"),
    ).where(F.col("_k") < len(THRESHOLDS))
    # At grid point i a row is predicted 1 when it reaches more than i points.
    tp = (F.col("_P") - F.col("_cp")).cast("double")
    fp = (F.col("_N") - F.col("_cn")).cast("double")
    fn = F.col("_cp").cast("double")
    f1 = F.coalesce(safe_div(2.0 * tp, 2.0 * tp + fp + fn), F.lit(0.0))
    g = g.withColumns({"f1": f1, "t": F.col("_k").cast("double") * F.lit(THRESHOLD_STEP) + F.lit(0.1)})
    best = g.groupBy(*by).agg(F.min_by(F.struct("t", "f1"), F.struct((-F.col("f1")).alias("o"), F.col("_k"))).alias("b"))
    out = best.select(
        *by,
        F.when(F.col("b.f1") > 0, F.col("b.t")).otherwise(F.lit(0.5)).alias("best_threshold"),
        F.col("b.f1").alias("best_f1"),
    )
    return _unfill(out, by)


def confusion_counts(scores: DataFrame, by: list[str], threshold: Column) -> DataFrame:
    """tp, fp, tn, fn per group with predicted 1 when score >= threshold."""
    s = scores.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    pred = F.col("score") >= threshold
    return s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & (F.col("label") == 1)).alias("tp"),
        F.count_if(pred & (F.col("label") != 1)).alias("fp"),
        F.count_if(~pred & (F.col("label") != 1)).alias("tn"),
        F.count_if(~pred & (F.col("label") == 1)).alias("fn"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1, each 0 on an empty denominator."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return counts.withColumns(
        {
            "accuracy": _zero(safe_div(tp + tn, tp + fp + tn + fn)),
            "precision": _zero(safe_div(tp, tp + fp)),
            "recall": _zero(safe_div(tp, tp + fn)),
            "f1": _zero(safe_div(2 * tp, 2 * tp + fp + fn)),
        }
    )


def classification_stats(scores: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    m = threshold_metrics(confusion_counts(scores, by, F.lit(threshold)))
    auc = roc_auc(scores, by).select(*by, "auc")
    return m.join(auc, by, "left").select(*by, "rows", "accuracy", "precision", "recall", "f1", "auc")


def confusion_matrix(scores: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    """Four rows per group (actual x predicted), zero-filled."""
    c = confusion_counts(scores, by, F.lit(threshold))
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return c.select(*by, F.explode(cells).alias("c")).select(*by, "c.actual", "c.predicted", F.col("c.count").cast("long").alias("count"))


def classification_report(scores: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy, macro and weighted means."""
    c = confusion_counts(scores, by, F.lit(threshold))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    c = c.withColumns(
        {
            "p1": _zero(safe_div(tp, tp + fp)), "r1": _zero(safe_div(tp, tp + fn)),
            "p0": _zero(safe_div(tn, tn + fn)), "r0": _zero(safe_div(tn, tn + fp)),
            "s1": (F.col("tp") + F.col("fn")).cast("long"), "s0": (F.col("tn") + F.col("fp")).cast("long"),
        }
    )
    c = c.withColumns(
        {
            "f1_1": _zero(safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))),
            "f1_0": _zero(safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))),
            "n": F.col("s0") + F.col("s1"),
        }
    )
    w0, w1 = F.col("s0") / F.col("n"), F.col("s1") / F.col("n")

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), _zero(safe_div(tp + tn, F.col("n"))), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", _zero(w0 * F.col("p0") + w1 * F.col("p1")), _zero(w0 * F.col("r0") + w1 * F.col("r1")),
            _zero(w0 * F.col("f1_0") + w1 * F.col("f1_1")), F.col("n")),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.row_label", "r.precision", "r.recall", "r.f1", "r.support")


def regression_stats(preds: DataFrame, by: list[str], target: str = "target", prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R^2 = 1 - SSE/SST over rows with a prediction and a target."""
    p = preds.where(F.col(target).isNotNull() & F.col(prediction).isNotNull())
    e = F.col(prediction) - F.col(target)
    agg = p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(target) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(*by, "rows", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def model_comparison(scores: DataFrame, thresholds: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """AUC, AP and threshold metrics at each group's own best threshold."""
    by = list(by)
    s = spread_join(scores, thresholds.select(*by, "best_threshold"), by)
    m = threshold_metrics(confusion_counts(s, by, F.col("best_threshold")))
    # The threshold is constant within a group, so it is carried by the aggregate.
    thr = s.groupBy(*by).agg(F.first("best_threshold").alias("best_threshold"))
    auc = roc_auc(scores, by).select(*by, "auc")
    ap = average_precision(scores, by)
    return (
        auc.join(ap, by).join(m, by).join(thr, by)
        .select(*by, "auc", "ap", "accuracy", "precision", "recall", "f1", "best_threshold")
    )


COMPARISON_METRICS = ["auc", "ap", "accuracy", "precision", "recall", "f1"]


def _long_metrics(table: DataFrame, metrics: list[str]) -> DataFrame:
    return table.select(
        "model",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("kv"),
    ).select("model", "kv.metric", "kv.value")


def normalize_metrics(table: DataFrame, metrics: list[str] = COMPARISON_METRICS) -> DataFrame:
    """Min-max scale each metric across models; unchanged when all models are equal."""
    long = _long_metrics(table, metrics)
    rng = long.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    j = long.join(rng, "metric")
    norm = F.when(F.col("_hi") == F.col("_lo"), F.col("value")).otherwise((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return j.select("model", "metric", "value", norm.alias("normalized"))


def best_model(table: DataFrame, metrics: list[str] = COMPARISON_METRICS) -> DataFrame:
    """Per metric the model with the highest value, ties by model name."""
    long = _long_metrics(table, metrics).where(F.col("value").isNotNull())
    w = long.groupBy("metric").agg(F.min_by(F.struct("model", "value"), F.struct((-F.col("value")).alias("o"), F.col("model"))).alias("b"))
    return w.select("metric", F.col("b.model").alias("model"), F.col("b.value").alias("value"))


def fold_table(scores: DataFrame, preds: DataFrame, classifiers: list[str], regressors: list[str], threshold: float = 0.5) -> DataFrame:
    """One row per fold: accuracy, F1 and AUC of each classifier, MAE, RMSE and R^2 of each regressor."""
    by = ["model", "fold"]
    cls = threshold_metrics(confusion_counts(scores, by, F.lit(threshold))).join(roc_auc(scores, by), by, "left")
    reg = regression_stats(preds, by)
    c_aggs = []
    for m in classifiers:
        for src, suffix in (("accuracy", "acc"), ("f1", "f1"), ("auc", "auc")):
            c_aggs.append(F.max(F.when(F.col("model") == m, F.col(src))).alias(f"{m}_{suffix}"))
    r_aggs = []
    for m in regressors:
        for src in ("mae", "rmse", "r2"):
            r_aggs.append(F.max(F.when(F.col("model") == m, F.col(src))).alias(f"{m}_{src}"))
    c = cls.groupBy("fold").agg(*c_aggs)
    r = reg.groupBy("fold").agg(*r_aggs)
    return c.join(r, "fold", "full").orderBy("fold")


def oof_summary(scores: DataFrame, preds: DataFrame) -> DataFrame:
    """Pooled per-model summary: rank and threshold metrics, or regression errors."""
    by = ["model"]
    cls = roc_auc(scores, by).select("model", "auc").join(average_precision(scores, by), by).join(best_threshold(scores, by), by)
    cls = cls.select(
        "model", "auc", "ap", "best_threshold", "best_f1",
        *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")],
    )
    reg = regression_stats(preds, by).select(
        "model", *[F.lit(None).cast("double").alias(c) for c in ("auc", "ap", "best_threshold", "best_f1")], "mae", "rmse", "r2"
    )
    return cls.unionByName(reg)

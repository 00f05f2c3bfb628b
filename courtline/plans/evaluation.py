"""Model evaluation over the prediction log: accuracy, ROC, log loss, calibration, reports.

Every metric takes a scored table and grouping columns, so one pass covers
every model and season. The ROC computations never sort a whole model's
scores in one task: scores are reduced to per-value label counts (a grouped
aggregate), and cumulative counts over the sorted values come from the
blocked running-sum operator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import records as R
from courtline.operators.history import even_blocks, running_before
from courtline.plans import audits, ingest
from courtline.plans.storage import materialize
from courtline.sources import feeds

PREDICTION_COLUMNS = ["game_id", "model_name", "prediction_id", "prob_home_cover", "pred_home_cover", "scored_at"]
#: Months of a season in playing order.
SEASON_MONTHS = ["October", "November", "December", "January", "February", "March", "April", "May", "June"]
#: Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
LOG_LOSS_EPS = 1e-15


def latest_predictions_from(log: DataFrame) -> DataFrame:
    """One row per (game, model): the latest ``scored_at``, then the larger ``prediction_id``.

    A grouped aggregate with ``max_by``: map-side partial aggregation keeps
    only one candidate per key and partition before the shuffle.
    """
    latest = F.max_by(F.struct(*[c for c in PREDICTION_COLUMNS if c not in ("game_id", "model_name")]),
                      F.struct("scored_at", "prediction_id"))
    return (log.groupBy("game_id", "model_name").agg(latest.alias("p"))
            .select("game_id", "model_name", "p.prediction_id", "p.prob_home_cover", "p.pred_home_cover",
                    "p.scored_at"))


def latest_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_predictions_from(feeds.model_predictions(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the current-prediction table, write it and return it."""
    return materialize(spark, latest_predictions_table(spark, data_dir), "latest_predictions", out_path)


def scored_set_from(predictions: DataFrame, paired_lines: DataFrame) -> DataFrame:
    """Current predictions of games with paired lines, with the cover label, season and line date."""
    games = paired_lines.select("game_id", "season", "line_date",
                                R.cover_label("h_spread", "h_line_spread").alias("label"))
    return predictions.join(games, "game_id", "inner")


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_set_from(latest_predictions_table(spark, data_dir), audits.pair_lines_by_location(spark, data_dir))


# --- metric operators ------------------------------------------------------------

def accuracy(df: DataFrame, by: list[str], label: str = "label", pred: str = "pred_home_cover") -> DataFrame:
    """Rows with a prediction and the share predicted correctly, per group."""
    rows = df.where(F.col(pred).isNotNull())
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg((F.col(pred) == F.col(label)).cast("double")).alias("accuracy"))


def log_loss(df: DataFrame, by: list[str], label: str = "label", prob: str = "prob_home_cover") -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-15, 1 - 1e-15]."""
    p = F.col(prob)
    p = F.when(p < LOG_LOSS_EPS, F.lit(LOG_LOSS_EPS)).when(p > 1 - LOG_LOSS_EPS, F.lit(1 - LOG_LOSS_EPS)).otherwise(p)
    y = F.col(label).cast("double")
    loss = -(y * F.ln(p) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p))
    return df.where(F.col(prob).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                                              F.avg(loss).alias("log_loss"))


def score_counts(df: DataFrame, by: list[str], label: str = "label", prob: str = "prob_home_cover",
                 resolution: int | None = None) -> DataFrame:
    """Label counts per distinct score (or per score rounded to ``resolution`` steps)."""
    score = F.col(prob) if resolution is None else F.round(F.col(prob) * resolution) / resolution
    return (df.where(F.col(prob).isNotNull())
            .groupBy(*by, score.alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))


def _cumulative(counts: DataFrame, by: list[str], descending: bool) -> DataFrame:
    key = -F.col("score") if descending else F.col("score")
    blocked = even_blocks(counts.withColumn("_key", key), [*by, "_key"])
    return running_before(blocked, by, "_block", ["_key"], {"pos_before": F.col("pos"), "neg_before": F.col("neg")})


def roc_auc(df: DataFrame, by: list[str], label: str = "label", prob: str = "prob_home_cover",
            resolution: int | None = None) -> DataFrame:
    """Area under the ROC curve per group, ties counting half (the rank-sum form).

    ``auc = sum over scores of pos * (neg below + neg at / 2) / (n_pos * n_neg)``.
    With ``resolution`` the scores are first rounded, which bounds the number
    of distinct values for very large scored sets.
    """
    cum = _cumulative(score_counts(df, by, label, prob, resolution), by, descending=False)
    return (cum.groupBy(*by)
            .agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                 F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_area"))
            .select(*by, "n_pos", "n_neg",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
                    .alias("auc")))


def roc_curve(df: DataFrame, by: list[str], label: str = "label", prob: str = "prob_home_cover") -> DataFrame:
    """Corner points of the ROC curve per group: threshold, fpr and tpr, numbered from 0.

    Thresholds are the distinct scores in descending order, after a first
    point (NULL, 0, 0). A point other than the first and last is dropped when
    its count increments from the previous point equal those to the next.
    """
    cum = _cumulative(score_counts(df, by, label, prob), by, descending=True)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                  F.count(F.lit(1)).alias("n_points"))
    nxt = cum.select(*[F.col(c).alias(f"_n_{c}") for c in by], (F.col("seq_pos") - 1).alias("_n_pos"),
                     F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    cond = reduce(lambda a, b: a & b, [cum[c].eqNullSafe(nxt[f"_n_{c}"]) for c in by]) & (cum["seq_pos"] == nxt["_n_pos"])
    points = cum.join(nxt, cond, "left").join(totals, by, "inner")
    redundant = (F.col("next_pos").isNotNull() & (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg")))
    kept = points.where(~redundant).select(
        *by, F.col("score").alias("threshold"), F.col("_key"), F.col("_block"),
        ((F.col("neg_before") + F.col("neg")) / F.when(F.col("n_neg") > 0, F.col("n_neg"))).alias("fpr"),
        ((F.col("pos_before") + F.col("pos")) / F.when(F.col("n_pos") > 0, F.col("n_pos"))).alias("tpr"))
    numbered = running_before(kept, by, "_block", ["_key"], {"_one": F.lit(1)})
    curve = numbered.select(*by, (F.col("seq_pos") + 1).cast("int").alias("point"), "threshold", "fpr", "tpr")
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(curve)


def calibration(df: DataFrame, by: list[str], label: str = "label", prob: str = "prob_home_cover",
                bins: int = 10) -> DataFrame:
    """Mean score and observed rate per right-closed equal-width bin (0 goes to bin 1)."""
    b = F.greatest(F.ceil(F.col(prob) * bins), F.lit(1)).cast("int")
    return (df.where(F.col(prob).isNotNull()).groupBy(*by, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(prob).alias("mean_prob"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate")))


def class_report(df: DataFrame, by: list[str], label: str = "label", pred: str = "pred_home_cover") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages; 0 for 0/0."""
    rows = df.where(F.col(pred).isNotNull())
    counts = rows.groupBy(*by).agg(*[
        F.count_if((F.col(label) == y) & (F.col(pred) == p)).alias(f"n_{y}{p}") for y in (0, 1) for p in (0, 1)])

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    per_class = {}
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"n_{c}{c}"), F.col(f"n_{o}{c}"), F.col(f"n_{c}{o}")
        precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
        per_class[c] = (precision, recall, ratio(2 * precision * recall, precision + recall), tp + fn)
    total = per_class[0][3] + per_class[1][3]

    def entry(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    macro = [(per_class[0][i] + per_class[1][i]) / 2.0 for i in range(3)]
    weighted = [ratio(per_class[0][i] * per_class[0][3] + per_class[1][i] * per_class[1][3], total) for i in range(3)]
    entries = F.array(entry("0", *per_class[0]), entry("1", *per_class[1]),
                      entry("macro avg", *macro, total), entry("weighted avg", *weighted, total))
    return counts.select(*by, F.inline(entries))


# --- registered queries ------------------------------------------------------------

def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(scored_set(spark, data_dir), ["model_name", "season"])


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(scored_set(spark, data_dir), ["model_name", "season"])


def roc_auc_approx(spark: SparkSession, data_dir: str, resolution: int = 1 << 20) -> DataFrame:
    """AUC per model over all seasons from scores rounded to ``1 / resolution`` steps."""
    return roc_auc(scored_set(spark, data_dir), ["model_name"], resolution=resolution)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(scored_set(spark, data_dir), ["model_name"])


def log_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_loss(scored_set(spark, data_dir), ["model_name", "season"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration(scored_set(spark, data_dir), ["model_name"])


def class_report_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_report(scored_set(spark, data_dir), ["model_name"])


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model and month name, pooled over seasons, October to June."""
    scored = scored_set(spark, data_dir).where(F.col("line_date").isNotNull())
    scored = scored.withColumn("month_name", R.month_name("line_date")).where(F.col("month_name").isin(*SEASON_MONTHS))
    order = F.array_position(F.array(*[F.lit(m) for m in SEASON_MONTHS]), F.col("month_name")).cast("int")
    out = accuracy(scored.withColumn("month_order", order), ["model_name", "month_name", "month_order"])
    return out.select("model_name", "month_name", "month_order", "n", "accuracy")


def threshold_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: how often the class equals ``prob > 0.5``."""
    preds = latest_predictions_table(spark, data_dir).where(
        F.col("prob_home_cover").isNotNull() & F.col("pred_home_cover").isNotNull())
    agree = (F.col("pred_home_cover") == 1) == (F.col("prob_home_cover") > 0.5)
    return (preds.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), F.count_if(agree).alias("n_agree"))
            .withColumn("agree_share", F.col("n_agree") / F.col("n").cast("double")))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and season: rows, accuracy, ROC area and log loss side by side."""
    scored = scored_set(spark, data_dir)
    by = ["model_name", "season"]
    rows = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))
    acc = accuracy(scored, by).select(*by, "accuracy")
    auc = roc_auc(scored, by).select(*by, "auc")
    loss = log_loss(scored, by).select(*by, "log_loss")
    return (rows.join(acc, by, "left").join(auc, by, "left").join(loss, by, "left")
            .select(*by, "n_rows", "accuracy", "auc", "log_loss"))


# --- reference SQL (DuckDB), used by the tests --------------------------------

#: DuckDB statement for the current predictions.
LATEST_PREDICTIONS_SQL = """
SELECT game_id, model_name, prediction_id, prob_home_cover, pred_home_cover, scored_at FROM model_predictions
QUALIFY row_number() OVER (PARTITION BY game_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
"""

_SCORED = f"""scored AS (
    SELECT p.*, l.season, l.line_date, CASE WHEN l.h_spread + l.h_line_spread > 0 THEN 1 ELSE 0 END AS label
    FROM ({LATEST_PREDICTIONS_SQL}) p JOIN ({audits.PAIR_LINES_BY_LOCATION_SQL}) l ON p.game_id = l.game_id)"""

#: DuckDB statement for accuracy per model and season.
ACCURACY_BY_MODEL_SQL = f"""
WITH {_SCORED}
SELECT model_name, season, count(*) AS n, avg(CASE WHEN pred_home_cover = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored WHERE pred_home_cover IS NOT NULL GROUP BY model_name, season
"""


def _auc_sql(by: str) -> str:
    return f"""
WITH {_SCORED},
s AS (SELECT * FROM scored WHERE prob_home_cover IS NOT NULL),
pairs AS (
    SELECT {", ".join(f"a.{c}" for c in by.split(", "))},
        sum(CASE WHEN a.prob_home_cover > b.prob_home_cover THEN 1.0
                 WHEN a.prob_home_cover = b.prob_home_cover THEN 0.5 ELSE 0 END) AS wins
    FROM s a JOIN s b ON {" AND ".join(f"a.{c} = b.{c}" for c in by.split(", "))} AND a.label = 1 AND b.label = 0
    GROUP BY {", ".join(f"a.{c}" for c in by.split(", "))}),
n AS (SELECT {by}, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
      FROM s GROUP BY {by})
SELECT n.{by.replace(", ", ", n.")}, n_pos, n_neg,
    CASE WHEN n_pos > 0 AND n_neg > 0 THEN pairs.wins / (n_pos * n_neg) END AS auc
FROM n LEFT JOIN pairs ON {" AND ".join(f"n.{c} = pairs.{c}" for c in by.split(", "))}
"""


#: DuckDB statement for exact ROC area per model and season (every positive-negative pair).
ROC_AUC_BY_MODEL_SQL = _auc_sql("model_name, season")

#: DuckDB statement for log loss per model and season.
LOG_LOSS_BY_MODEL_SQL = f"""
WITH {_SCORED},
c AS (SELECT *, least(greatest(prob_home_cover, 1e-15), 1 - 1e-15) AS p FROM scored WHERE prob_home_cover IS NOT NULL)
SELECT model_name, season, count(*) AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM c GROUP BY model_name, season
"""

#: DuckDB statement for calibration bins per model.
CALIBRATION_BINS_SQL = f"""
WITH {_SCORED}
SELECT model_name, greatest(ceil(prob_home_cover * 10), 1)::INTEGER AS bin, count(*) AS n,
    avg(prob_home_cover) AS mean_prob, avg(label::DOUBLE) AS observed_rate
FROM scored WHERE prob_home_cover IS NOT NULL GROUP BY 1, 2
"""

#: DuckDB statement for accuracy by month.
ACCURACY_BY_MONTH_SQL = f"""
WITH {_SCORED},
m AS (SELECT *, strftime(line_date, '%B') AS month_name FROM scored
      WHERE line_date IS NOT NULL AND pred_home_cover IS NOT NULL)
SELECT model_name, month_name,
    list_position({SEASON_MONTHS!r}, month_name)::INTEGER AS month_order, count(*) AS n,
    avg(CASE WHEN pred_home_cover = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM m WHERE month_name IN ({", ".join(repr(x) for x in SEASON_MONTHS)}) GROUP BY 1, 2
"""

#: DuckDB statement for class/probability agreement.
THRESHOLD_AGREEMENT_SQL = f"""
SELECT model_name, count(*) AS n,
    count(*) FILTER (WHERE (pred_home_cover = 1) = (prob_home_cover > 0.5)) AS n_agree,
    count(*) FILTER (WHERE (pred_home_cover = 1) = (prob_home_cover > 0.5))::DOUBLE / count(*) AS agree_share
FROM ({LATEST_PREDICTIONS_SQL}) p
WHERE prob_home_cover IS NOT NULL AND pred_home_cover IS NOT NULL GROUP BY model_name
"""

#: DuckDB statement for the per-class report.
CLASS_REPORT_SQL = f"""
WITH {_SCORED},
c AS (SELECT model_name,
        count(*) FILTER (WHERE label = 0 AND pred_home_cover = 0) AS n00,
        count(*) FILTER (WHERE label = 0 AND pred_home_cover = 1) AS n01,
        count(*) FILTER (WHERE label = 1 AND pred_home_cover = 0) AS n10,
        count(*) FILTER (WHERE label = 1 AND pred_home_cover = 1) AS n11
      FROM scored WHERE pred_home_cover IS NOT NULL GROUP BY model_name),
k AS (SELECT model_name, n00 + n01 AS s0, n10 + n11 AS s1,
        CASE WHEN n00 + n10 > 0 THEN n00::DOUBLE / (n00 + n10) ELSE 0 END AS p0,
        CASE WHEN n00 + n01 > 0 THEN n00::DOUBLE / (n00 + n01) ELSE 0 END AS r0,
        CASE WHEN n11 + n01 > 0 THEN n11::DOUBLE / (n11 + n01) ELSE 0 END AS p1,
        CASE WHEN n11 + n10 > 0 THEN n11::DOUBLE / (n11 + n10) ELSE 0 END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
          CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT model_name, 'weighted avg',
    CASE WHEN s0 + s1 > 0 THEN (p0 * s0 + p1 * s1) / (s0 + s1) ELSE 0 END,
    CASE WHEN s0 + s1 > 0 THEN (r0 * s0 + r1 * s1) / (s0 + s1) ELSE 0 END,
    CASE WHEN s0 + s1 > 0 THEN (f0 * s0 + f1 * s1) / (s0 + s1) ELSE 0 END, s0 + s1 FROM f
"""

#: DuckDB statement for the thinned ROC curve per model.
ROC_CURVE_POINTS_SQL = f"""
WITH {_SCORED},
c AS (SELECT model_name, prob_home_cover AS t, count(*) FILTER (WHERE label = 1) AS pos,
          count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored WHERE prob_home_cover IS NOT NULL GROUP BY 1, 2),
n AS (SELECT model_name, sum(pos) AS n_pos, sum(neg) AS n_neg FROM c GROUP BY 1),
cum AS (SELECT c.*, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
            lead(pos) OVER (PARTITION BY model_name ORDER BY t DESC) AS next_pos,
            lead(neg) OVER (PARTITION BY model_name ORDER BY t DESC) AS next_neg
        FROM c WINDOW w AS (PARTITION BY model_name ORDER BY t DESC ROWS UNBOUNDED PRECEDING)),
kept AS (SELECT * FROM cum WHERE NOT (next_pos IS NOT NULL AND pos = next_pos AND neg = next_neg))
SELECT n.model_name, 0 AS point, NULL::DOUBLE AS threshold,
    CASE WHEN n_neg > 0 THEN 0.0 END AS fpr, CASE WHEN n_pos > 0 THEN 0.0 END AS tpr FROM n
UNION ALL
SELECT k.model_name, row_number() OVER (PARTITION BY k.model_name ORDER BY t DESC)::INTEGER, t,
    CASE WHEN n_neg > 0 THEN fp / n_neg END, CASE WHEN n_pos > 0 THEN tp / n_pos END
FROM kept k JOIN n ON n.model_name = k.model_name
"""

#: DuckDB statement for the per-model, per-season comparison.
MODEL_COMPARISON_REPORT_SQL = f"""
WITH r AS (SELECT model_name, season, count(*) AS n_rows FROM ({_SCORED.split(" AS (", 1)[1][:-1]}) x GROUP BY 1, 2),
acc AS ({ACCURACY_BY_MODEL_SQL}),
auc AS ({ROC_AUC_BY_MODEL_SQL}),
ll AS ({LOG_LOSS_BY_MODEL_SQL})
SELECT r.model_name, r.season, r.n_rows, acc.accuracy, auc.auc, ll.log_loss
FROM r LEFT JOIN acc USING (model_name, season) LEFT JOIN auc USING (model_name, season)
       LEFT JOIN ll USING (model_name, season)
"""

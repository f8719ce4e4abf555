"""Anomaly flags, ranked alerts and their evaluation against planted labels.

Distributed building blocks used here:

* :func:`exact_quantile` finds an exact order statistic without sorting or collecting all values:
  approximate quantiles narrow the candidate range a few times, then only the value counts inside
  the final narrow range (a bounded number) reach the driver.
* :func:`global_rank` numbers rows 1..n in a total order with a range-partitioned sort plus
  per-partition offsets, instead of an unpartitioned window that would run in one task.
* :func:`roc_auc` counts the negatives below each score with running totals by range, for the same reason.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize
from tokendesk.operators.ordering import preceding_total


CONTAMINATION = 0.012
# Rows of a candidate range whose value counts may be brought to the driver to finish a quantile.
EXACT_QUANTILE_ROWS = 100_000
APPROX_ACCURACY = 10_000


def stand_in_score(zscores: DataFrame) -> DataFrame:
    """Z-scores replaced by s = |z_qty| + |z_price| (null terms 0), half-even to 6 places, which SQL can state exactly."""
    s = F.coalesce(F.abs("z_qty"), F.lit(0.0)) + F.coalesce(F.abs("z_price"), F.lit(0.0))
    return zscores.withColumn("score", F.bround(s, 6)).drop("z_qty", "z_price")


def _walk(pairs, ranks):
    """Values at 0-based ``ranks`` (ascending) from sorted (value, count) pairs."""
    out, seen, i = {}, 0, 0
    todo = sorted(set(ranks))
    for value, count in pairs:
        seen += count
        while i < len(todo) and todo[i] < seen:
            out[todo[i]] = value
            i += 1
        if i == len(todo):
            break
    return out


def exact_quantile(values: DataFrame, col: str, q: float,
                   max_rows: int = EXACT_QUANTILE_ROWS,
                   accuracy: int = APPROX_ACCURACY) -> float | None:
    """The q-quantile of ``col`` (nulls ignored), linearly interpolated between order statistics.

    Equals ``percentile(col, q)``. Each narrowing pass is one aggregate; the range shrinks by about
    ``accuracy / 4`` per pass, so a few passes suffice at any size.
    """
    x = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull()).persist()
    try:
        return _exact_quantile(x, q, max_rows, accuracy)
    finally:
        x.unpersist()


def _exact_quantile(x: DataFrame, q: float, max_rows: int, accuracy: int) -> float | None:
    n = x.count()
    if n == 0:
        return None
    h = (n - 1) * q
    k0 = int(math.floor(h))
    k1 = min(k0 + 1, n - 1)
    frac = h - k0
    lo = hi = None
    below, m = 0, n
    margin = 2.0 / accuracy
    while True:
        sub = x if lo is None else x.where((F.col("_v") >= lo) & (F.col("_v") <= hi))
        if m <= max_rows:
            pairs = sub.groupBy("_v").count().orderBy("_v").collect()
            got = _walk([(r["_v"], r["count"]) for r in pairs], [k0 - below, k1 - below])
            v0, v1 = got[k0 - below], got[k1 - below]
            return v0 + (v1 - v0) * frac
        r0 = max(0.0, (k0 - below) / m - margin)
        r1 = min(1.0, (k1 - below) / m + margin)
        new_lo, new_hi = sub.agg(F.percentile_approx("_v", [r0, r1], accuracy)).first()[0]
        counts = sub.agg(
            F.count_if(F.col("_v") < new_lo).alias("lt"),
            F.count_if((F.col("_v") >= new_lo) & (F.col("_v") <= new_hi)).alias("inside"),
        ).first()
        new_below = below + counts["lt"]
        holds = new_below <= k0 and k1 < new_below + counts["inside"]
        if holds and new_lo == new_hi:
            return float(new_lo)
        if holds and counts["inside"] < m:
            lo, hi, below, m = new_lo, new_hi, new_below, counts["inside"]
        elif margin >= 1.0:
            return _halved_quantile(sub, k0 - below, k1 - below, frac)
        else:
            margin *= 4


def _halved_quantile(x: DataFrame, k0: int, k1: int, frac: float) -> float:
    """The value between ranks ``k0`` and ``k1`` of ``_v``, by halving the range of values.

    Each pass is one aggregate that brings three numbers to the driver.
    """
    low, high = x.agg(F.min("_v"), F.max("_v")).first()
    below = 0
    while low < high:
        middle = low / 2 + high / 2
        lower = F.col("_v") <= middle
        n, left, right = x.where(F.col("_v").between(low, high)).agg(
            F.count_if(lower), F.max(F.when(lower, F.col("_v"))), F.min(F.when(~lower, F.col("_v")))
        ).first()
        if k1 < below + n:
            high = left
        elif k0 >= below + n:
            low, below = right, below + n
        else:
            return left + (right - left) * frac
    return low


def alert_threshold(scores: DataFrame, score_col: str = "score", contamination: float = CONTAMINATION) -> float | None:
    """The exact (1 - contamination) quantile of the scores; none without scores."""
    return exact_quantile(scores, score_col, 1.0 - contamination)


def flag_above(scores: DataFrame, threshold: float | None, score_col: str = "score") -> DataFrame:
    """The score replaced by anomaly_score = score - threshold, and flagged when above 0."""
    centred = F.col(score_col) - F.lit(threshold).cast("double")
    return scores.select(
        *[c for c in scores.columns if c != score_col],
        centred.alias("anomaly_score"),
        F.coalesce(centred > 0, F.lit(False)).alias("flagged"),
    )


def flag_anomalies(scores: DataFrame, score_col: str = "score",
                   contamination: float = CONTAMINATION) -> DataFrame:
    """Flags against the scores' own threshold. They are read more than once: pass a stored table."""
    return flag_above(scores, alert_threshold(scores, score_col, contamination), score_col)


def approx_alert_threshold(scores: DataFrame, score_col: str = "score",
                           contamination: float = CONTAMINATION,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Threshold from one approximate-quantile aggregate (rank error 1/accuracy), and the flag count.

    Two passes: the sketch aggregate, then one count against the resulting scalar.
    """
    s = F.col(score_col)
    threshold = scores.agg(F.percentile_approx(s, 1.0 - contamination, accuracy)).first()[0]
    cut = F.lit(threshold).cast("double")
    return scores.agg(
        cut.alias("threshold"),
        F.count_if(s > cut).alias("n_flagged"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n in the given total order, computed without a one-task window.

    The sort is range-partitioned; the sorted rows are checkpointed so their partition and position
    ids stay fixed, then each row's rank is its partition's offset plus its position.
    """
    sorted_rows = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), 33)
    with_pid = sorted_rows.withColumn("_pid", pid)
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = with_pid.join(F.broadcast(offsets), "_pid", "inner")
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return ranked.withColumn(name, (F.col("_offset") + position + 1).cast("long")).drop(
        "_mid", "_pid", "_offset"
    )


def ranked_alerts(flags: DataFrame) -> DataFrame:
    """Flagged trades, which carry their amounts and label, ranked by score (ties by event_id)."""
    ranked = global_rank(flags.where("flagged"), [F.col("anomaly_score").desc(), F.col("event_id")])
    return ranked.select(
        "event_id", "timestamp", "symbol", "quantity", "price_usd", "notional_usd", "anomaly_score", "is_anomaly", "rank",
    )


def alert_metrics(flags_with_labels: DataFrame) -> DataFrame:
    """Precision, recall, F1 (0 on a zero denominator, 4 places) and the two counts."""
    positive = F.col("is_anomaly") == 1
    c = flags_with_labels.agg(
        F.count_if(F.col("flagged")).alias("n_flagged"),
        F.count_if(positive).alias("n_ground_truth_anomalies"),
        F.count_if(F.col("flagged") & positive).alias("_tp"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    p = ratio(F.col("_tp"), F.col("n_flagged"))
    r = ratio(F.col("_tp"), F.col("n_ground_truth_anomalies"))
    staged = c.withColumns({"_p": p, "_r": r})
    f1 = ratio(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r"))
    return staged.select(
        F.bround("_p", 4).alias("precision"),
        F.bround("_r", 4).alias("recall"),
        F.bround(f1, 4).alias("f1"),
        "n_flagged",
        "n_ground_truth_anomalies",
    )


def _score_ranges(df: DataFrame, score_col: str, ranges: int) -> list[float]:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(v for v in df.approxQuantile(score_col, probs, 1.0 / (4 * ranges)) if v is not None))
    return [-math.inf, *(cuts or [0.0]), math.inf]  # without scores any cut does; two ranges are the least


def roc_auc(scored: DataFrame, score_col: str = "anomaly_score", label_col: str = "is_anomaly",
            ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half), 4 places; null when a class is empty.

    Per distinct score: positives p and negatives n. AUC = sum p x (negatives below + n / 2) / (P x N).
    The scores are cut into ``ranges`` for this, by default as many as a shuffle has partitions.
    """
    positive = F.col(label_col) == 1
    per_score = scored.where(F.col(score_col).isNotNull()).groupBy(F.col(score_col).cast("double").alias("_s")).agg(
        F.count_if(positive).alias("_p"), F.count_if(~positive).alias("_n")
    )
    terms = preceding_total(per_score, ["_s"], "_n", "_below", ranges).select(
        "_p", "_n", (F.col("_p") * (F.col("_below") + F.col("_n") / 2)).alias("_term")
    )
    total = terms.agg(*[F.sum(name).cast("double").alias(name) for name in ("_term", "_p", "_n")])
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_term") / (F.col("_p") * F.col("_n")))
    return total.select(F.bround(auc, 4).alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, score_col: str = "anomaly_score", label_col: str = "is_anomaly",
                   bins: int = 1000) -> DataFrame:
    """ROC AUC from at most ``bins`` quantile bins of the score; rows of one bin count as ties."""
    positive = F.col(label_col) == 1
    x = scored.select(F.col(score_col).cast("double").alias("_s"), positive.alias("_pos")).where(
        F.col("_s").isNotNull()
    )
    splits = _score_ranges(x, "_s", bins)
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(x)
    per_bin = binned.groupBy("_b").agg(
        F.count_if("_pos").cast("double").alias("_p"), F.count_if(~F.col("_pos")).cast("double").alias("_n")
    )
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    terms = per_bin.select(
        "_p", "_n",
        (F.col("_p") * (F.coalesce(F.sum("_n").over(below), F.lit(0.0)) + F.col("_n") / 2)).alias("_term"),
    )
    total = terms.agg(F.sum("_term").alias("_num"), F.sum("_p").alias("_P"), F.sum("_n").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N")))
    return total.select(auc.alias("roc_auc"))


def monthly_alert_rate_by_class(flags_with_labels: DataFrame, classified: DataFrame) -> DataFrame:
    """Per (month, class) of ledger trades: trades, alerts, labelled anomalies and alert rate."""
    cls = classified.select("event_id", "trade_month", "asset_class")
    joined = flags_with_labels.join(cls, "event_id", "inner")
    agg = joined.groupBy("trade_month", "asset_class").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("flagged")).alias("alerts"),
        F.count_if(F.col("is_anomaly") == 1).alias("labelled_anomalies"),
    )
    return agg.withColumn(
        "alert_rate", F.bround(F.col("alerts").cast("double") / F.col("trades"), 4)
    )

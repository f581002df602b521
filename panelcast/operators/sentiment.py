"""Roll classified headlines up into counts, shares and a weighted verdict per symbol.

Input rows are (symbol, seq, headline, label, score): one per collected headline with
the classifier's label (positive, negative, anything else is neutral) and confidence.
Every roll-up is one aggregation per symbol; the weighted score needs only the label
counts and the per-label score sums, so it costs a single shuffle.

Scoring rules: margin = max(1, 5% of the headlines); positive headlines weigh 1.0, or
1.5 when positives lead negatives by more than the margin; negative ones -1.0, or -1.5
when negatives lead by more than the margin; neutral ones lean +0.1 or -0.1 toward a
side that leads by more than the margin, else 0. The average weighted confidence above
0.2 is Positive, below -0.2 Negative, otherwise Neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import capitalize

SCORE_COLUMNS = ["symbol", "pos", "neg", "neu", "total", "margin", "positive_weight",
                 "negative_weight", "neutral_lean", "avg_score", "verdict"]


def _label() -> F.Column:
    lab = F.lower(F.col("label"))
    return F.when(lab == "positive", F.lit("positive")).when(
        lab == "negative", F.lit("negative")).otherwise(F.lit("neutral"))


def _per_symbol(classified: DataFrame, symbols: DataFrame) -> DataFrame:
    lab = _label()
    agg = classified.groupBy("symbol").agg(
        F.count_if(lab == "positive").alias("pos"), F.count_if(lab == "negative").alias("neg"),
        F.count_if(lab == "neutral").alias("neu"), F.count(F.lit(1)).alias("total"),
        F.sum(F.when(lab == "positive", F.col("score"))).alias("_s_pos"),
        F.sum(F.when(lab == "negative", F.col("score"))).alias("_s_neg"),
        F.sum(F.when(lab == "neutral", F.col("score"))).alias("_s_neu"))
    j = symbols.select("symbol").distinct().join(agg, "symbol", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("pos", "neg", "neu", "total")}
    zero.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("_s_pos", "_s_neg", "_s_neu")})
    return j.withColumns(zero)


def sentiment_counts(classified: DataFrame, symbols: DataFrame) -> DataFrame:
    """Positive, negative and neutral headline counts per symbol (zeros included)."""
    return _per_symbol(classified, symbols).select("symbol", "pos", "neg", "neu", "total")


def sentiment_score(classified: DataFrame, symbols: DataFrame) -> DataFrame:
    """Counts, margin, weights, average weighted confidence and verdict per symbol."""
    d = _per_symbol(classified, symbols)
    pos, neg, total = F.col("pos"), F.col("neg"), F.col("total")
    margin = F.greatest(F.lit(1.0), total * F.lit(0.05))
    diff = pos - neg
    d = d.withColumns({
        "margin": margin,
        "positive_weight": F.when(diff > margin, F.lit(1.5)).otherwise(F.lit(1.0)),
        "negative_weight": F.when(diff < -margin, F.lit(-1.5)).otherwise(F.lit(-1.0)),
        "neutral_lean": F.when(pos > neg + margin, F.lit(0.1))
                         .when(neg > pos + margin, F.lit(-0.1)).otherwise(F.lit(0.0)),
    })
    weighted = (F.col("positive_weight") * F.col("_s_pos")
                + F.col("negative_weight") * F.col("_s_neg")
                + F.col("neutral_lean") * F.col("_s_neu"))
    d = d.withColumn("avg_score", F.coalesce(F.try_divide(weighted, total), F.lit(0.0)))
    verdict = (F.when(F.col("avg_score") > 0.2, F.lit("Positive"))
               .when(F.col("avg_score") < -0.2, F.lit("Negative")).otherwise(F.lit("Neutral")))
    return d.withColumn("verdict", verdict).select(*SCORE_COLUMNS)


def sentiment_distribution(classified: DataFrame) -> DataFrame:
    """Share of each capitalised label among a symbol's headlines (one decimal)."""
    counts = classified.groupBy("symbol", _label().alias("label")).agg(
        F.count(F.lit(1)).alias("headlines"))
    total = F.sum("headlines").over(Window.partitionBy("symbol"))
    return counts.select("symbol", capitalize(F.col("label")).alias("label"),
                         F.col("headlines").cast("bigint"),
                         F.round(F.lit(100.0) * F.col("headlines") / total, 1).alias("share_pct"))


def annotated_headlines(classified: DataFrame) -> DataFrame:
    """Numbered listing of distinct headlines: ``'<item>. [<label> | <score>] <text>'``.

    A text is listed once at the position of its first occurrence; the label and score
    shown are those of its last occurrence.
    """
    per_text = classified.groupBy("symbol", "headline").agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct(F.lower("label").alias("label"), F.col("score").alias("score")),
                 F.col("seq")).alias("_last"))
    item = F.row_number().over(Window.partitionBy("symbol").orderBy("first_seq"))
    d = per_text.select("symbol", item.cast("int").alias("item"), "headline",
                        F.col("_last.label").alias("label"), F.col("_last.score").alias("score"))
    line = F.format_string("%d. [%s | %.3f] %s", F.col("item"), F.col("label"), F.col("score"),
                           F.col("headline"))
    return d.withColumn("line", line)


def next_return_check(verdicts: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Compare each symbol's verdict with its close return from the last bar on or before
    ``as_of`` to the first bar after it."""
    d = F.to_date("timestamp")
    members_bars = bars.join(verdicts.select("symbol"), "symbol", "left_semi")
    ends = members_bars.groupBy("symbol").agg(
        F.max_by(F.when(d <= F.lit(as_of), F.col("close")),
                 F.when(d <= F.lit(as_of), F.col("timestamp"))).alias("c0"),
        F.min_by(F.when(d > F.lit(as_of), F.col("close")),
                 F.when(d > F.lit(as_of), F.col("timestamp"))).alias("c1"))
    j = verdicts.select("symbol", "verdict", "avg_score").join(ends, "symbol", "left")
    ret = F.try_divide(F.col("c1"), F.col("c0")) - F.lit(1.0)
    agrees = (F.when(F.col("verdict") == "Positive", ret > 0)
              .when(F.col("verdict") == "Negative", ret < 0))
    return j.select("symbol", "verdict", "avg_score", ret.alias("next_return"),
                    F.when(ret.isNotNull(), agrees).alias("agrees"))


def sentiment_by_day(classified: DataFrame, capped: DataFrame) -> DataFrame:
    """Per symbol and collected news day: label counts and the mean signed confidence.

    ``classified`` holds (symbol, seq, label, score) of the collected headlines and
    ``capped`` their (symbol, seq, news_date). A positive headline counts +score, a
    negative one -score, a neutral one 0, so ``net_score`` runs from -1 (every headline
    confidently negative) to 1; it is the day-by-day series behind the verdict. One join
    on the collection key and one aggregation per (symbol, day), both partial map-side.
    """
    lab = _label()
    signed = (F.when(lab == "positive", F.col("score"))
              .when(lab == "negative", -F.col("score")).otherwise(F.lit(0.0)))
    rows = classified.select("symbol", "seq", "label", "score").join(
        capped.select("symbol", "seq", "news_date"), ["symbol", "seq"], "inner")
    return rows.groupBy("symbol", "news_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("headlines"),
        F.count_if(lab == "positive").cast("bigint").alias("pos"),
        F.count_if(lab == "negative").cast("bigint").alias("neg"),
        F.count_if(lab == "neutral").cast("bigint").alias("neu"),
        F.avg(signed).alias("net_score"))

"""Model features per symbol and bar, known before the bar opens.

Every feature uses only earlier rows of the same symbol (the previous bar's close, a
frame of the n rows before the current one, ...), except ``gap``/``gap_pct`` which use
the row's own open. Targets look one row ahead. All windows share one partitioning
(symbol) and order (timestamp), so the whole table is computed inside the partitions of
the panel with no shuffle of its own.

Feature families (column names are the model's input names):

* lags: close/open/volume of the previous 1-3 rows
* returns: return_1d, return_5d, return_10d, gap, gap_pct
* rolling: sma_5, sma_10, std_5, std_10, volume_avg_10
* ratios: price_vs_sma5, price_vs_sma10, price_vs_vwap, volume_spike, volume_change_pct,
  range_lag1
* macd: ema_26, MACD, MACD_signal (exponential averages started on the first panel row)
* rsi: RSI_14
* market: relative_return_1d, rolling_corr_10, return_vs_sp500 (need ``target_sp500``)
* bands: price_vs_upper_band, price_vs_lower_band
* skew: return_skew_5d; stoch: stoch_k; accel: price_accel
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import adjusted_skew, gain, loss, pct_change, pearson, safe_div, trailing
from panelcast.operators.ewm import macd

def by_symbol():
    """Rows of one symbol in time order."""
    return Window.partitionBy("symbol").orderBy("timestamp")

# The 37 model inputs in table order.
FEATURES = [
    "close_lag1", "close_lag2", "close_lag3", "open_lag1", "open_lag2", "open_lag3",
    "volume_lag1", "volume_lag2", "volume_lag3", "return_1d", "return_5d", "gap", "gap_pct",
    "sma_5", "sma_10", "std_5", "std_10", "ema_26", "price_vs_sma5", "price_vs_sma10",
    "price_vs_vwap", "volume_avg_10", "volume_spike", "volume_change_pct", "range_lag1",
    "MACD", "MACD_signal", "RSI_14", "return_10d", "relative_return_1d", "rolling_corr_10",
    "return_vs_sp500", "price_vs_upper_band", "price_vs_lower_band", "return_skew_5d",
    "stoch_k", "price_accel",
]
MARKET_FEATURES = ["relative_return_1d", "rolling_corr_10", "return_vs_sp500"]
FEATURES_NO_MARKET = [f for f in FEATURES if f not in MARKET_FEATURES]

FAMILIES = {
    "lags": FEATURES[:9],
    "returns": ["return_1d", "return_5d", "return_10d", "gap", "gap_pct"],
    "rolling": ["sma_5", "sma_10", "std_5", "std_10", "volume_avg_10"],
    "ratios": ["price_vs_sma5", "price_vs_sma10", "price_vs_vwap", "volume_spike",
               "volume_change_pct", "range_lag1"],
    "macd": ["ema_26", "MACD", "MACD_signal"],
    "rsi": ["RSI_14"],
    "market": ["relative_return_1d", "rolling_corr_10", "return_vs_sp500"],
    "bands": ["price_vs_upper_band", "price_vs_lower_band"],
    "skew": ["return_skew_5d"],
    "stoch": ["stoch_k"],
    "accel": ["price_accel"],
}


class _Frames:
    """Window specs of one build, created once: each spec costs JVM round trips."""

    def __init__(self):
        self.w = by_symbol()
        self._before = {}

    def before(self, n: int):
        """Frame of the n rows before the current one (never the current row)."""
        if n not in self._before:
            self._before[n] = self.w.rowsBetween(-n, -1)
        return self._before[n]

    def lag(self, c: str, k: int) -> F.Column:
        return F.lag(c, k).over(self.w)


def with_macd_inputs(panel: DataFrame) -> DataFrame:
    """Add _e26, _macd (e12 - e26 per row) and _signal (span-9 average of _macd)."""
    d = macd(panel, "close", 12, 26, 9, names=("_e12", "_e26", "_macd", "_signal"))
    return d.drop("_e12")


def add_features(panel: DataFrame, families=None, with_target: bool = True) -> DataFrame:
    """Panel rows plus the requested feature families (all by default) and both targets.

    ``panel`` has symbol, timestamp, open, high, low, close, volume, vwap and, for the
    market family, target_sp500.
    """
    fams = list(FAMILIES) if families is None else list(families)
    fr = _Frames()
    lag, before = fr.lag, fr.before
    d = panel
    if "macd" in fams:
        d = with_macd_inputs(d)

    # Stage 1: values of earlier rows and per-row inputs of later windows.
    c1, c2 = lag("close", 1), lag("close", 2)
    stage1 = {
        "_c1": c1, "_c2": c2, "_c3": lag("close", 3), "_c6": lag("close", 6),
        "_c11": lag("close", 11),
        "_diff": F.col("close") - c1,
        "return_1d": pct_change(c1, c2),
        "_next_close": F.lead("close", 1).over(fr.w),
        "_is_last": F.lead("timestamp", 1).over(fr.w).isNull(),
    }
    d = d.withColumns(stage1)
    d = d.withColumns({"_gain": gain(F.col("_diff")), "_loss": loss(F.col("_diff"))})

    c1 = F.col("_c1")
    out = {}
    if "lags" in fams:
        for c in ("close", "open", "volume"):
            for k in (1, 2, 3):
                out[f"{c}_lag{k}"] = lag(c, k)
    if "returns" in fams or "skew" in fams or "market" in fams:
        out["return_1d"] = F.col("return_1d")
    if "returns" in fams:
        out["return_5d"] = pct_change(c1, F.col("_c6"))
        out["return_10d"] = pct_change(c1, F.col("_c11"))
        out["gap"] = F.col("open") - c1
        out["gap_pct"] = safe_div(F.col("open") - c1, c1)
    sma_5 = trailing(F.avg("close"), F.col("close"), before(5), 5)
    sma_10 = trailing(F.avg("close"), F.col("close"), before(10), 10)
    vol_10 = trailing(F.avg("volume"), F.col("volume"), before(10), 10)
    if "rolling" in fams:
        out["sma_5"] = sma_5
        out["sma_10"] = sma_10
        out["std_5"] = trailing(F.stddev_samp("close"), F.col("close"), before(5), 5)
        out["std_10"] = trailing(F.stddev_samp("close"), F.col("close"), before(10), 10)
        out["volume_avg_10"] = vol_10
    if "ratios" in fams:
        v1 = lag("volume", 1)
        out["price_vs_sma5"] = safe_div(c1, sma_5)
        out["price_vs_sma10"] = safe_div(c1, sma_10)
        out["price_vs_vwap"] = safe_div(c1, lag("vwap", 1))
        out["volume_spike"] = safe_div(v1, vol_10)
        out["volume_change_pct"] = pct_change(v1, lag("volume", 2))
        out["range_lag1"] = lag("high", 1) - lag("low", 1)
    if "macd" in fams:
        out["ema_26"] = lag("_e26", 1)
        out["MACD"] = lag("_macd", 1)
        out["MACD_signal"] = lag("_signal", 1)
    if "rsi" in fams:
        g = trailing(F.avg("_gain"), F.col("_gain"), before(14), 14)
        lo = trailing(F.avg("_loss"), F.col("_loss"), before(14), 14)
        out["RSI_14"] = (F.when((lo == 0) & (g > 0), F.lit(100.0))
                         .when(lo > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))
    if "market" in fams:
        m = F.col("target_sp500")
        out["relative_return_1d"] = F.col("return_1d") - m
        out["rolling_corr_10"] = pearson(F.col("return_1d"), m, before(10), 10)
        out["return_vs_sp500"] = safe_div(F.col("return_1d"), m + F.lit(1e-6))
    if "bands" in fams:
        mu = trailing(F.avg("close"), F.col("close"), before(20), 20)
        sd = trailing(F.stddev_samp("close"), F.col("close"), before(20), 20)
        out["price_vs_upper_band"] = safe_div(c1, mu + F.lit(2.0) * sd)
        out["price_vs_lower_band"] = safe_div(c1, mu - F.lit(2.0) * sd)
    if "skew" in fams:
        out["return_skew_5d"] = adjusted_skew(F.col("return_1d"), before(5), 5)
    if "stoch" in fams:
        lo14 = trailing(F.min("low"), F.col("low"), before(14), 14)
        hi14 = trailing(F.max("high"), F.col("high"), before(14), 14)
        out["stoch_k"] = safe_div(c1 - lo14, hi14 - lo14 + F.lit(1e-6))
    if "accel" in fams:
        out["price_accel"] = c1 - F.lit(2.0) * F.col("_c2") + F.col("_c3")
    if with_target:
        out["target_return"] = pct_change(F.col("_next_close"), F.col("close"))
        out["target_direction"] = F.when(F.col("_next_close") > F.col("close"), F.lit(1)) \
            .otherwise(F.lit(0)).cast("int")
    out["is_last"] = F.col("_is_last")
    d = d.withColumns(out)
    return d


def family_table(panel: DataFrame, family: str) -> DataFrame:
    """symbol, timestamp and the columns of one feature family."""
    d = add_features(panel, [family], with_target=False)
    return d.select("symbol", "timestamp", *FAMILIES[family])


def target_return(panel: DataFrame) -> DataFrame:
    """Next row's close return for every panel row (NULL on a symbol's last row)."""
    nxt = F.lead("close", 1).over(by_symbol())
    return panel.select("symbol", "timestamp", pct_change(nxt, F.col("close")).alias("target"))


def target_direction(panel: DataFrame) -> DataFrame:
    """1 when the next row closes strictly higher, else 0 (last row 0)."""
    nxt = F.lead("close", 1).over(by_symbol())
    up = F.when(nxt > F.col("close"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return panel.select("symbol", "timestamp", up.alias("target"))


def _all_set(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def features_regression(panel: DataFrame, features=FEATURES, carry=()) -> DataFrame:
    """Complete feature rows with their next-bar return, plus each symbol's last row.

    The last row carries the newest features and a NULL target: it is the row a model
    predicts from. ``carry`` names panel columns to keep beside the features.
    """
    d = add_features(panel, None if features is FEATURES else _families_for(features))
    keep = (_all_set(features) & F.col("target_return").isNotNull()) | F.col("is_last")
    return d.where(keep).select("symbol", "timestamp", *carry, *features,
                                F.col("target_return").alias("target"))


def features_classification(panel: DataFrame, carry=()) -> DataFrame:
    """Complete feature rows with the next-bar direction; the last kept row of each
    symbol gets a NULL target (it may be an earlier day than the last bar). ``carry`` names
    panel columns to keep beside the features."""
    d = add_features(panel).where(_all_set(FEATURES))
    last_kept = F.lead("timestamp", 1).over(by_symbol()).isNull()
    target = F.when(~last_kept, F.col("target_direction")).cast("int")
    return d.select("symbol", "timestamp", *carry, *FEATURES, target.alias("target"))


def features_single(tail: DataFrame) -> DataFrame:
    """34 features (no market columns) with next-bar return, plus the last row."""
    return features_regression(tail, FEATURES_NO_MARKET)


def _families_for(features) -> list[str]:
    wanted = set(features)
    return [f for f, cols in FAMILIES.items() if wanted & set(cols)]

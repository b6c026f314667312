"""Per-series window metrics: moving averages, volatility, RSI, drawdown and risk.

A series is the rows of one ``partition_by`` group (a ticker, or a ticker within one
extract batch) in ``order_by`` order. Frames count rows, not days. Every window here
shares the same partitioning, so the whole family costs one exchange on the series
key; a series is bounded by its trading days, so no task holds more than one
ticker's calendar.

Means and deviations use exact integer units (see ``tickerflow.functions.numeric``).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickerflow.config import TransformConfig
from tickerflow.functions import sqltext as _sql
from tickerflow.functions.numeric import HALF_BITS, price_halves, r4, r4_product, square_halves, units, variance_numerator

INDICATOR_COLUMNS = ("ma_7", "ma_30", "volatility_7", "volatility_30", "price_change_pct",
                     "price_vs_ma7", "price_vs_ma30", "volume_ma_7", "volume_trend", "rsi_14")
RISK_COLUMNS = ("max_drawdown", "sharpe_ratio", "value_at_risk_5", "return_skewness", "return_kurtosis")


def _frame(w, k: int):
    return w.rowsBetween(-(k - 1), 0)


def _windows(partition_by, order_by):
    ordered = Window.partitionBy(*partition_by).orderBy(*order_by)
    whole = Window.partitionBy(*partition_by)
    return ordered, whole


def _whole(total: str) -> Column:
    """The value of a total that is summed in two halves."""
    return F.col(f"{total}_high") * 2.0**HALF_BITS + F.col(f"{total}_low")


def add_indicators(df: DataFrame, partition_by=("ticker",), order_by=("trade_date",),
                   cfg: TransformConfig = TransformConfig(), keep_previous_close: bool = False) -> DataFrame:
    """Add the ten rolling indicators; needs close, volume and daily_return.

    A series shorter than ``cfg.min_history`` rows gets null in all ten.

    The JVM compiles only methods of limited length and interprets longer ones. The
    indicators are therefore rounded after a last window, which counts the series' rows,
    and not in the projection that computes them.
    """
    _, whole = _windows(partition_by, order_by)
    sel = [F.col(c) for c in df.columns]
    if keep_previous_close:
        sel.append(F.col("_prev_close").alias("previous_bar_close"))
    counted = indicator_values(df, partition_by, order_by, cfg).withColumn("_n_all", F.count(F.lit(1)).over(whole))
    return counted.select(*sel, *[F.when(F.col("_n_all") >= cfg.min_history, r4(c)).alias(c) for c in INDICATOR_COLUMNS])


def indicator_values(df: DataFrame, partition_by=("ticker",), order_by=("trade_date",),
                     cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """``df`` with the ten indicators, not rounded and for series of any length, and the ``_prev_close``.

    Rolling sums are running totals minus the total ``k`` rows earlier: exact integer
    arithmetic with constant work per row, whatever the window length. Prices, volumes and
    squared returns are summed in two halves, so that no total leaves 64 bits.
    """
    w, _ = _windows(partition_by, order_by)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    ks, kl, kv, kr = cfg.short_window, cfg.long_window, cfg.volatility_window, cfg.rsi_window
    close_high, close_low = price_halves("close")
    rows = df.withColumns({"_close_high": close_high, "_close_low": close_low, "_r": units("daily_return")})
    moves = rows.withColumns({
        "_pos": F.row_number().over(w), "_prev_close": F.lag("close").over(w),
        "_up_high": F.coalesce(F.col("_close_high") - F.lag("_close_high").over(w), F.lit(0)),
        "_up_low": F.coalesce(F.col("_close_low") - F.lag("_close_low").over(w), F.lit(0))})
    # The low half is less than one unit of the high half, which therefore decides the sign unless it is 0.
    rises = (F.col("_up_high") > 0) | ((F.col("_up_high") == 0) & (F.col("_up_low") > 0))
    square_high, square_low = square_halves(F.col("_r"))
    summed = {"_close_high": F.col("_close_high"), "_close_low": F.col("_close_low"),
              "_volume_high": F.shiftright("volume", HALF_BITS), "_volume_low": F.col("volume").bitwiseAND(F.lit(2**HALF_BITS - 1)),
              "_r1": F.col("_r"), "_r2_high": square_high, "_r2_low": square_low,
              **{f"_gain_{half}": F.when(rises, F.col(f"_up_{half}")).otherwise(0) for half in ("high", "low")},
              **{f"_loss_{half}": F.when(rises, 0).otherwise(-F.col(f"_up_{half}")) for half in ("high", "low")}}
    change = F.try_divide(F.col("close") - F.col("_prev_close"), F.col("_prev_close")) * 100.0
    totals = moves.withColumns({**summed, "price_change_pct": change}).withColumns({c: F.sum(c).over(cum) for c in summed})
    spans = {"_close": (ks, kl), "_volume": (ks,), "_gain": (kr,), "_loss": (kr,), "_r2": (ks, kv)}
    rolled = [(f"{c}_{half}", f"{c}_{k}_{half}", k) for c, lengths in spans.items() for k in lengths for half in ("high", "low")]
    rolled += [("_r1", f"_r1_{k}", k) for k in (ks, kv)]
    sums = totals.withColumns({name: F.col(c) - F.coalesce(F.lag(c, k).over(w), F.lit(0)) for c, name, k in rolled})

    pos = F.col("_pos")
    n_s = F.least(pos, F.lit(ks))

    def spread(k):
        return variance_numerator(F.least(pos, F.lit(k)), F.col(f"_r1_{k}"), F.col(f"_r2_{k}_high"), F.col(f"_r2_{k}_low"), most=k)

    def std(k):
        n = F.least(pos, F.lit(k))
        return F.when(n > 1, F.sqrt(F.col(f"_spread_{k}") / (n * (n - 1))) / 1e6)

    close = F.col("close")
    gains, losses = F.col("_gains"), F.col("_losses")
    means = sums.withColumns({f"_spread_{k}": spread(k) for k in (ks, kv)}).withColumns({
        "ma_7": _whole(f"_close_{ks}") / n_s / 10000.0, "ma_30": F.when(pos >= kl, _whole(f"_close_{kl}") / F.lit(kl) / 10000.0),
        "volume_ma_7": _whole(f"_volume_{ks}") / n_s, "_gains": _whole(f"_gain_{kr}"), "_losses": _whole(f"_loss_{kr}")})
    exact = means.withColumns({
        "volatility_7": std(ks), "volatility_30": F.when(pos >= kv, std(kv)),
        "price_vs_ma7": F.try_divide(close - F.col("ma_7"), F.col("ma_7")) * 100.0,
        "price_vs_ma30": F.try_divide(close - F.col("ma_30"), F.col("ma_30")) * 100.0,
        "volume_trend": F.try_divide(F.col("volume") - F.col("volume_ma_7"), F.col("volume_ma_7")) * 100.0,
        "rsi_14": F.when((pos >= kr) & ((gains + losses) > 0), F.lit(100.0) * gains / (gains + losses))})
    return exact.select(*df.columns, "_prev_close", *INDICATOR_COLUMNS)


def add_drawdown(df: DataFrame, partition_by=("ticker",), order_by=("trade_date",)) -> DataFrame:
    """Running growth of one unit, product of (1 + r), and drawdown from its running peak.

    The peak starts at row 1's growth, so a loss on row 1 is not a drawdown. Values are
    unrounded; callers round.
    """
    w, _ = _windows(partition_by, order_by)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    r = F.col("daily_return") / 100.0
    out = df.withColumn("_growth", F.product(F.lit(1.0) + r).over(cum))
    peak = F.max("_growth").over(cum)
    return out.withColumn("_drawdown", (F.col("_growth") - peak) / peak)


def total_returns(history: DataFrame) -> DataFrame:
    """Growth of one unit held since a ticker's first bar: by price alone, and with every later dividend put back in.

    Values are unrounded. After a close of 0, which nothing can be divided by, the growth
    with dividends stays null.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    through = w.rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("close").over(w)
    step = F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(F.try_divide(F.col("close") + F.col("dividend"), before))
    rows = history.withColumn("_step", step).withColumn("_first", F.first("close").over(through))
    whole = F.count("_step").over(through) == F.count(F.lit(1)).over(through)
    return rows.select("ticker", "trade_date", F.try_divide("close", "_first").alias("price_index"),
                       F.when(whole, F.product("_step").over(through)).alias("total_return_index"))


def add_risk(df: DataFrame, partition_by=("ticker",), order_by=("trade_date",),
             cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """Repeat each series' ``risk_figures`` on all of its rows. ``df`` is read twice: hand over a stored table."""
    return df.join(risk_figures(df, partition_by, order_by, cfg).drop("bars"), list(partition_by), "left").select(*df.columns, *RISK_COLUMNS)


def risk_figures(df: DataFrame, partition_by=("ticker",), order_by=("trade_date",),
                 cfg: TransformConfig = TransformConfig()) -> DataFrame:
    """One row per series with its number of ``bars`` and its risk figures; null below ``cfg.min_risk_history`` rows.

    max drawdown, Sharpe ratio (no risk-free rate), value at risk as the linearly
    interpolated quantile of r, and bias-corrected skewness and excess kurtosis.
    A constant series has Sharpe, skewness and kurtosis 0. Only returns and the columns of
    the order are shuffled and sorted, and only a series' returns are ever listed.
    """
    falls = add_drawdown(df.select(*partition_by, *order_by, "daily_return"), partition_by, order_by)
    r_u = units("daily_return")
    high, low = square_halves(F.col("_r_u"))
    r = F.col("_r_u") / 1e6
    sums = (falls.select(*partition_by, "_drawdown", r_u.alias("_r_u")).groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("bars"), F.min("_drawdown").alias("_deepest"), F.sum("_r_u").alias("_s1"), F.sum(high).alias("_high"),
                 F.sum(low).alias("_low"), F.skewness(r).alias("_g1"), F.kurtosis(r).alias("_g2"), F.sort_array(F.collect_list("_r_u")).alias("_sorted")))
    n, num, g1, g2 = (F.col(c) for c in ("bars", "_num", "_g1", "_g2"))
    rows = sums.withColumn("_num", variance_numerator(n, F.col("_s1"), F.col("_high"), F.col("_low")))
    std_r = F.when(n > 1, F.sqrt(num / (n * (n - 1))) / 1e6)
    sharpe = F.when(num == 0, F.lit(0.0)).otherwise(F.col("_s1") / n / 1e6 / std_r * math.sqrt(cfg.periods_per_year))
    # Linear interpolation at 0-based position q * (n - 1), done in integers: q is num_q / den.
    num_q, den = Decimal(str(cfg.var_quantile)).as_integer_ratio()
    place = (n - 1) * num_q
    lo_pos = F.floor(place / den)
    v_lo = F.get("_sorted", lo_pos.cast("int"))
    v_hi = F.get("_sorted", F.least(lo_pos + 1, n - 1).cast("int"))
    var_units = v_lo * den + (v_hi - v_lo) * (place - lo_pos * den)  # units of 1e-6 / den
    skew = F.when(num == 0, F.lit(0.0)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(num == 0, F.lit(0.0)).otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    cols = {
        "max_drawdown": r4_product("_deepest"),
        "sharpe_ratio": r4(sharpe),
        "value_at_risk_5": F.floor(var_units / (den * 100.0) + 0.5) / 10000.0,
        "return_skewness": r4(skew),
        "return_kurtosis": r4(kurt),
    }
    return rows.select(*partition_by, "bars", *[F.when(n >= cfg.min_risk_history, e).alias(k) for k, e in cols.items()])


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

def _spec(partition=("ticker",), order=("trade_date",)) -> str:
    return f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join(order)}"


def indicator_cte(name: str = "ind", src: str = "mrows", partition=("ticker",), order=("trade_date",)) -> str:
    """CTE adding the window sums behind the ten indicators to ``src``.

    Rows are numbered once (``seq``) and every window orders by that number, so rows
    that tie on ``order`` keep one position across all windows.
    """
    part = ", ".join(partition)
    w = f"PARTITION BY {part} ORDER BY seq"
    return f"""{name} AS (SELECT *,
  count(*) OVER (PARTITION BY {part}) AS n_all,
  count(*) OVER w7 AS n7, sum(cu) OVER w7 AS s7, count(*) OVER w30 AS n30, sum(cu) OVER w30 AS s30,
  lag(close) OVER w AS prev_close, sum(volume) OVER w7 AS vs7, seq AS rn,
  sum(CAST(du AS HUGEINT)) OVER w7 AS a7, sum(CAST(du AS HUGEINT) * du) OVER w7 AS b7,
  sum(CAST(du AS HUGEINT)) OVER w30 AS a30, sum(CAST(du AS HUGEINT) * du) OVER w30 AS b30,
  sum(greatest(dd, 0)) OVER w14 AS g14, sum(greatest(-dd, 0)) OVER w14 AS l14, count(*) OVER w14 AS n14
FROM (SELECT *, {_sql.units('close')} AS cu, {_sql.units('daily_return')} AS du,
        coalesce({_sql.units('close')} - lag({_sql.units('close')}) OVER ({w}), 0) AS dd
      FROM (SELECT *, row_number() OVER ({_spec(partition, order)}) AS seq FROM {src}))
WINDOW w AS ({w}), w7 AS ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w14 AS ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
  w30 AS ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""


_W = _spec()
_IND = indicator_cte()
_MA7 = "(s7 / n7 / 10000.0)"
_MA30 = "(CASE WHEN n30 = 30 THEN s30 / n30 / 10000.0 END)"
_VMA = "(vs7 / n7)"


def _gated(expr: str) -> str:
    return f"CASE WHEN n_all >= 7 THEN {expr} END"


def _std(n: str, a: str, b: str) -> str:
    return f"(CASE WHEN {n} > 1 THEN sqrt(CAST({n} * {b} - {a} * {a} AS DOUBLE) / ({n} * ({n} - 1))) / 1000000.0 END)"


INDICATOR_SQL = {
    "ma_7": _gated(_sql.r4(_MA7)),
    "ma_30": _gated(_sql.r4(_MA30)),
    "volatility_7": _gated(_sql.r4(_std("n7", "a7", "b7"))),
    "volatility_30": _gated(_sql.r4(f"CASE WHEN n30 = 30 THEN {_std('n30', 'a30', 'b30')} END")),
    "price_change_pct": _gated(_sql.r4("(close - prev_close) / nullif(prev_close, 0) * 100.0")),
    "price_vs_ma7": _gated(_sql.r4(f"(close - {_MA7}) / nullif({_MA7}, 0) * 100.0")),
    "price_vs_ma30": _gated(_sql.r4(f"(close - {_MA30}) / nullif({_MA30}, 0) * 100.0")),
    "volume_ma_7": _gated(_sql.r4(_VMA)),
    "volume_trend": _gated(_sql.r4(f"(volume - {_VMA}) / nullif({_VMA}, 0) * 100.0")),
    "rsi_14": _gated(f"CASE WHEN n14 = 14 AND g14 + l14 > 0 THEN {_sql.r4('100.0::DOUBLE * g14 / (g14 + l14)')} END"),
}


def _indicator_select(*cols: str, extra: str = "") -> str:
    parts = ["ticker", "trade_date", *[c if c not in INDICATOR_SQL else f"{INDICATOR_SQL[c]} AS {c}" for c in cols]]
    return _sql.with_ctes(_IND) + "SELECT " + ", ".join(parts) + extra + " FROM ind"


MOVING_AVERAGES_SQL = _indicator_select("close", "ma_7", "ma_30", "price_vs_ma7", "price_vs_ma30")
VOLATILITY_WINDOWS_SQL = _indicator_select("volatility_7", "volatility_30")
PRICE_CHANGE_SQL = _indicator_select("close", "prev_close AS previous_close", "price_change_pct")
VOLUME_TREND_SQL = _indicator_select("volume", "volume_ma_7", "volume_trend")
RSI_14_SQL = _indicator_select("rsi_14")
VOLUME_DIRECTION_SQL = _indicator_select(
    "volume", "CASE WHEN prev_close IS NULL OR close >= prev_close THEN 'up' ELSE 'down' END AS direction")

def drawdown_cte(name: str = "dd", src: str = "mrows", partition=("ticker",), order=("trade_date",)) -> str:
    w = f"{_spec(partition, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"""{name} AS (SELECT *, (growth - max(growth) OVER wc) / max(growth) OVER wc AS drawdown FROM (
  SELECT *, product(1.0 + daily_return / 100.0) OVER wc AS growth FROM {src} WINDOW wc AS ({w}))
  WINDOW wc AS ({w}))"""


_DD = drawdown_cte()
DRAWDOWN_SERIES_SQL = _sql.with_ctes(_DD) + (
    f"SELECT ticker, trade_date, {_sql.r4_product('growth')} AS cumulative_growth, "
    f"{_sql.r4_product('drawdown')} AS drawdown FROM dd")

def risk_cte(src: str = "dd", keys=("ticker",)) -> str:
    """CTE ``risk``: one row per series key with the five risk figures and the bar count."""
    k = ", ".join(keys)
    return f"""rk AS (SELECT {k}, count(*) AS n, min(drawdown) AS mdd, sum(CAST(ru AS HUGEINT)) AS s1,
  sum(CAST(ru AS HUGEINT) * ru) AS s2, skewness(ru / 1000000.0) AS sk, kurtosis(ru / 1000000.0) AS ku,
  list(ru ORDER BY ru) AS vals FROM (SELECT *, {_sql.units('daily_return')} AS ru FROM {src}) GROUP BY {k}),
rk2 AS (SELECT *, CAST(n * s2 - s1 * s1 AS DOUBLE) AS num, (n - 1) * 5 AS pos100 FROM rk),
rk3 AS (SELECT *, pos100 // 100 AS lo, pos100 % 100 AS frac FROM rk2),
risk AS (SELECT {k}, n AS bars,
  CASE WHEN n >= 5 THEN {_sql.r4_product('mdd')} END AS max_drawdown,
  CASE WHEN n >= 5 THEN CASE WHEN num = 0 THEN 0.0 ELSE
    {_sql.r4('(s1 / n / 1000000.0) / (sqrt(num / (n * (n - 1))) / 1000000.0) * sqrt(252.0)')} END END AS sharpe_ratio,
  CASE WHEN n >= 5 THEN floor((vals[lo + 1] * 100 + (vals[least(lo + 2, n)] - vals[lo + 1]) * frac) / 10000.0 + 0.5)
    / 10000.0 END AS value_at_risk_5,
  CASE WHEN n >= 5 THEN CASE WHEN num = 0 THEN 0.0 ELSE {_sql.r4('sk')} END END AS return_skewness,
  CASE WHEN n >= 5 THEN CASE WHEN num = 0 THEN 0.0 ELSE {_sql.r4('ku')} END END AS return_kurtosis
FROM rk3)"""


_RISK = risk_cte()
RISK_METRICS_SQL = _sql.with_ctes(_DD, _RISK) + "SELECT * FROM risk"

_CHART = _sql.with_ctes(_IND)
CANDLESTICK_SERIES_SQL = _CHART + f"""SELECT ticker, trade_date, open, high, low, close,
  CASE WHEN close >= open THEN 'up' ELSE 'down' END AS candle, {INDICATOR_SQL['ma_7']} AS ma_7,
  {INDICATOR_SQL['ma_30']} AS ma_30 FROM ind"""
RSI_ZONES_SQL = _CHART + f"""SELECT ticker, trade_date, close, ma_7, rsi_14,
  CASE WHEN rsi_14 IS NULL THEN NULL WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
  ELSE 'neutral' END AS zone FROM (SELECT *, {INDICATOR_SQL['ma_7']} AS ma_7, {INDICATOR_SQL['rsi_14']} AS rsi_14
  FROM ind)"""
VOLATILITY_SERIES_SQL = _CHART + f"SELECT ticker, trade_date, {INDICATOR_SQL['volatility_7']} * 100 AS volatility_pct FROM ind"
RETURN_DIRECTION_SQL = _CHART + "SELECT ticker, trade_date, daily_return, coalesce(daily_return >= 0, true) AS positive FROM ind"
VOLUME_SERIES_SQL = _CHART + f"""SELECT ticker, trade_date, volume, {INDICATOR_SQL['volume_ma_7']} AS volume_ma_7,
  CASE WHEN prev_close IS NULL OR close >= prev_close THEN 'up' ELSE 'down' END AS direction FROM ind"""

TOTAL_RETURNS_SQL = _sql.with_ctes("""steps AS (SELECT *, row_number() OVER w AS n, first_value(close) OVER w AS first_close,
  (close + dividend) / nullif(lag(close) OVER w, 0) AS step FROM history WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))""",
    base=(_sql.FLAGGED, _sql.CLEAN, _sql.HISTORY)) + """SELECT ticker, trade_date, close / nullif(first_close, 0) AS price_index,
  CASE WHEN count(*) FILTER (WHERE n > 1 AND step IS NULL) OVER w = 0 THEN product(CASE WHEN n = 1 THEN 1.0 ELSE step END) OVER w END AS total_return_index
FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

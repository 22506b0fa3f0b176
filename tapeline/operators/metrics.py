"""Trading and regression metrics, each computable per group with ``by``.

An empty ``by`` gives one row over all input.  Ratios are guarded so that
ANSI mode never divides by zero: a zero spread gives a ratio of 0, as the
metrics were defined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date
from tapeline.operators.ordered import (
    auto_block_rows,
    global_position,
    positions,
    running_sum_with_peak,
)

ANNUAL_FACTOR = 252
NO_LOSS_PROFIT_FACTOR = 999.0


def daily_pnl(df: DataFrame, by: Sequence[str] = (), time_col: str = "timestamp", pnl: str = "pnl") -> DataFrame:
    """PnL summed per UTC day (and group); days without trades are absent."""
    return df.groupBy(*by, utc_date(time_col).alias("date")).agg(
        F.sum(pnl).alias("pnl"), F.count(F.lit(1)).alias("trades")
    )


def _ratio_or_zero(num: Column, den: Column, zero_when: Column) -> Column:
    return F.when(zero_when | den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def sharpe_expr(values: str, factor: float = ANNUAL_FACTOR) -> Column:
    """Aggregate: sqrt(factor) * mean / population sd; 0 for zero spread."""
    v = F.col(values)
    return _ratio_or_zero(
        F.lit(math.sqrt(factor)) * F.avg(v), F.stddev_pop(v), F.min(v) == F.max(v)
    )


def sortino_expr(values: str, factor: float = ANNUAL_FACTOR) -> Column:
    """Aggregate: sqrt(factor) * mean / population sd of the negative values about their mean.

    0 when there is no negative value or their spread is 0.
    """
    v = F.col(values)
    neg = F.when(v < 0, v)
    return _ratio_or_zero(
        F.lit(math.sqrt(factor)) * F.avg(v),
        F.stddev_pop(neg),
        F.count(neg).isNull() | (F.count(neg) == 0) | (F.min(neg) == F.max(neg)),
    )


def daily_ratios(
    df: DataFrame, by: Sequence[str] = (), time_col: str = "timestamp", pnl: str = "pnl", factor: float = ANNUAL_FACTOR
) -> DataFrame:
    """Days, Sharpe and Sortino ratios of daily PnL sums, per group."""
    days = daily_pnl(df, by, time_col, pnl)
    return days.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        sharpe_expr("pnl", factor).alias("sharpe_ratio"),
        sortino_expr("pnl", factor).alias("sortino_ratio"),
    )


def win_rate_expr(pnl: str = "pnl") -> Column:
    """Aggregate: share of rows with PnL above 0; zero is not a win."""
    return F.avg(F.when(F.col(pnl) > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def gross_profit_expr(pnl: str = "pnl") -> Column:
    return F.coalesce(F.sum(F.when(F.col(pnl) > 0, F.col(pnl))), F.lit(0.0))


def gross_loss_expr(pnl: str = "pnl") -> Column:
    return F.coalesce(F.abs(F.sum(F.when(F.col(pnl) < 0, F.col(pnl)))), F.lit(0.0))


def profit_factor_from(gross_profit: Column, gross_loss: Column) -> Column:
    """Gross profit over gross loss; with no loss 999 if there is profit, else 0."""
    return F.when(gross_loss > 0, gross_profit / gross_loss).when(
        gross_profit > 0, F.lit(NO_LOSS_PROFIT_FACTOR)
    ).otherwise(F.lit(0.0))


def profit_factor(df: DataFrame, by: Sequence[str] = (), pnl: str = "pnl") -> DataFrame:
    return df.groupBy(*by).agg(
        gross_profit_expr(pnl).alias("gross_profit"), gross_loss_expr(pnl).alias("gross_loss")
    ).withColumn("profit_factor", profit_factor_from(F.col("gross_profit"), F.col("gross_loss")))


def max_drawdown(
    df: DataFrame,
    by: Sequence[str] = (),
    order: Sequence[str] = ("timestamp", "id"),
    pnl: str = "pnl",
    block_rows: int | None = None,
    absolute: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Minimum of (cum - peak) / peak per group, in ``order``.

    The peak is the running maximum of cumulative PnL, starting at the first
    cumulative value; a zero peak divides by 1.  A negative peak flips the sign,
    so an all-loss series gives 0, as defined.  ``absolute`` gives the
    minimum of cum - peak instead.  A group spanning many blocks carries its
    running sum and peak from block to block.  With ``decimals`` running sums
    are rounded, so that a sum back at zero counts as zero.
    """
    ranked, n = positions(df.select(*by, *order, pnl), [*by, *order], "_dpos")
    block_rows = block_rows or auto_block_rows(df.sparkSession, n)
    scanned = running_sum_with_peak(ranked, "_dpos", F.col(pnl), "_cum", "_peak", by, block_rows)
    if decimals is not None:
        scanned = scanned.withColumns({c: F.round(c, decimals) for c in ("_cum", "_peak")})
    if absolute:
        dd = F.col("_cum") - F.col("_peak")
    else:
        divisor = F.when(F.col("_peak") == 0, F.lit(1.0)).otherwise(F.col("_peak"))
        dd = (F.col("_cum") - F.col("_peak")) / divisor
    return scanned.groupBy(*by).agg(F.min(dd).alias("max_drawdown"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """RMSE, MAE and R2 = 1 - SSres/SStot (0 for a constant actual), per group."""
    e = F.col(actual) - F.col(predicted)
    a = F.col(actual)
    ss_tot = F.var_pop(a) * F.count(a)
    return df.groupBy(*by).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when((F.min(a) == F.max(a)) | (ss_tot == 0), F.lit(0.0))
        .otherwise(F.lit(1.0) - F.sum(e * e) / ss_tot)
        .alias("r2"),
    )


def directional_accuracy(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Percentage of rows where (predicted > 0) equals (actual > 0)."""
    agree = (F.col(predicted) > 0) == (F.col(actual) > 0)
    return df.groupBy(*by).agg(
        (F.lit(100.0) * F.avg(F.when(agree, F.lit(1.0)).otherwise(F.lit(0.0)))).alias("directional_accuracy")
    )


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], tie: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` (nulls ignored), one column per prob.

    The values are ordered on one distributed timeline; only the few rows at
    the needed positions are aggregated, so no task holds every value.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(value, *tie)
    n = vals.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [tuple([None] * len(probs))], ", ".join(f"q{i} double" for i in range(len(probs)))
        )
    wanted: dict[int, None] = {}
    for p in probs:
        h = p * (n - 1)
        wanted[int(math.floor(h))] = None
        wanted[int(math.ceil(h))] = None
    ranked = global_position(vals, [value, *tie], "_qpos").where(F.col("_qpos").isin(list(wanted)))
    picks = {r["_qpos"]: r[value] for r in ranked.select("_qpos", value).collect()}
    row = []
    for p in probs:
        h = p * (n - 1)
        lo, hi = int(math.floor(h)), int(math.ceil(h))
        row.append(picks[lo] + (h - lo) * (picks[hi] - picks[lo]))
    return df.sparkSession.createDataFrame(
        [tuple(float(x) for x in row)], ", ".join(f"q{i} double" for i in range(len(probs)))
    )

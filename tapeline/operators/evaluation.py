"""Evaluation of PnL predictions: gating, equity curves, fold metrics and slot reports.

Every function takes a DataFrame of predictions, so any model (or any other
source of predictions) can be evaluated the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import DAY_NAMES, day_name, utc_hour
from tapeline.operators import metrics
from tapeline.operators.ordered import auto_block_rows, positions, running_totals
from tapeline.session import materialize

FOLD_METRICS = [
    "rmse",
    "mae",
    "r2",
    "sharpe_ratio",
    "sortino_ratio",
    "max_drawdown",
    "win_rate",
    "profit_factor",
]


def gate_signal(df: DataFrame, actual: str = "actual_pnl", predicted: str = "predicted_pnl", out: str = "gated_pnl") -> DataFrame:
    """The PnL of trading only when the prediction is above 0; otherwise 0."""
    return df.withColumn(out, F.when(F.col(predicted) > 0, F.col(actual)).otherwise(F.lit(0.0)))


def equity_curve(
    df: DataFrame,
    order: Sequence[str] = ("timestamp", "id"),
    actual: str = "actual_pnl",
    gated: str = "gated_pnl",
    block_rows: int | None = None,
) -> DataFrame:
    """Running totals of actual and gated PnL on the global timeline."""
    ranked, n = positions(df, list(order), "_epos")
    block_rows = block_rows or auto_block_rows(df.sparkSession, n)
    summed = running_totals(
        ranked, "_epos", {"cumulative_pnl": F.col(actual), "cumulative_gated_pnl": F.col(gated)}, block_rows=block_rows
    )
    return summed.drop("_epos", "_blk")


def prediction_table(
    test_rows: DataFrame,
    fold: str = "fold",
    time_col: str = "timestamp",
    actual: str = "pnl",
    predicted: str = "predicted_pnl",
    strategy: str = "strategy_permutation",
) -> DataFrame:
    """Out-of-sample rows as (id, Timestamp, Actual_PnL, Predicted_PnL, Strategy, Hour, Day, Fold)."""
    return test_rows.select(
        "id",
        F.col(time_col).alias("Timestamp"),
        F.col(actual).cast("double").alias("Actual_PnL"),
        F.col(predicted).cast("double").alias("Predicted_PnL"),
        F.col(strategy).alias("Strategy"),
        utc_hour(time_col).alias("Hour"),
        day_name(time_col).alias("Day"),
        F.col(fold).cast("int").alias("Fold"),
    )


def fold_metric_suite(table: DataFrame, by: str = "Fold", decimals: int | None = None) -> DataFrame:
    """The eight metrics per fold of a prediction table; ``fold`` is the number as text.

    Regression metrics compare actual and predicted PnL; the trading metrics
    use actual PnL only (daily Sharpe and Sortino, drawdown in time order, win
    rate and profit factor), as the fold report defines them.  ``decimals``
    rounds the running sums of the drawdown.
    """
    reg = metrics.regression_metrics(table, "Actual_PnL", "Predicted_PnL", [by])
    ratios = metrics.daily_ratios(table, [by], "Timestamp", "Actual_PnL").select(by, "sharpe_ratio", "sortino_ratio")
    dd = metrics.max_drawdown(table, [by], ["Timestamp", "id"], "Actual_PnL", decimals=decimals)
    trading = table.groupBy(by).agg(
        metrics.win_rate_expr("Actual_PnL").alias("win_rate"),
        metrics.profit_factor_from(
            metrics.gross_profit_expr("Actual_PnL"), metrics.gross_loss_expr("Actual_PnL")
        ).alias("profit_factor"),
    )
    suite = reg.join(ratios, by).join(dd, by).join(trading, by)
    return suite.select(F.col(by).cast("string").alias("fold"), *FOLD_METRICS)


def fold_summary(suite: DataFrame) -> DataFrame:
    """Fold rows plus an unweighted MEAN row and a sample-deviation STD row, with the fold count."""
    # One row per fold, read four times below.
    suite = materialize(suite, "fold-metrics")
    n = suite.count()
    mean = suite.agg(*[F.avg(m).alias(m) for m in FOLD_METRICS]).select(F.lit("MEAN").alias("fold"), *FOLD_METRICS)
    std = suite.agg(*[F.stddev_samp(m).alias(m) for m in FOLD_METRICS]).select(F.lit("STD").alias("fold"), *FOLD_METRICS)
    return suite.unionByName(mean).unionByName(std).withColumn("folds", F.lit(n).cast("long"))


def gated_vs_baseline(table: DataFrame, factor: float = metrics.ANNUAL_FACTOR) -> DataFrame:
    """Trading every out-of-sample trade against trading only those predicted to win."""
    a = F.col("Actual_PnL")
    g = F.when(F.col("Predicted_PnL") > 0, a).otherwise(F.lit(0.0))
    active = g != 0
    root = F.lit(math.sqrt(factor))

    def sharpe(x):
        sd = F.stddev_pop(x)
        return F.when((sd == 0) | sd.isNull() | (F.min(x) == F.max(x)), F.lit(0.0)).otherwise(root * F.avg(x) / sd)

    gp_a = F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0))
    gl_a = F.coalesce(F.abs(F.sum(F.when(a < 0, a))), F.lit(0.0))
    ga = F.when(active, g)
    gp_g = F.coalesce(F.sum(F.when(ga > 0, ga)), F.lit(0.0))
    gl_g = F.coalesce(F.abs(F.sum(F.when(ga < 0, ga))), F.lit(0.0))
    n_active = F.count(ga)
    row = table.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(a).alias("total_a"),
        sharpe(a).alias("sharpe_a"),
        F.avg(_win(a)).alias("win_a"),
        metrics.profit_factor_from(gp_a, gl_a).alias("pf_a"),
        F.count_if(F.col("Predicted_PnL") > 0).alias("n_g"),
        F.sum(g).alias("total_g"),
        sharpe(g).alias("sharpe_g"),
        F.avg(_win(g)).alias("win_g"),
        F.when(n_active > 0, F.avg(F.when(active, _win(g)))).otherwise(F.lit(0.0)).alias("active_win_g"),
        F.when(n_active > 0, metrics.profit_factor_from(gp_g, gl_g)).otherwise(F.lit(0.0)).alias("pf_g"),
    )
    baseline = row.select(
        F.lit("baseline").alias("series"), F.col("n").alias("trades"), F.lit(1.0).alias("selection_rate"),
        F.col("total_a").alias("total_pnl"), F.col("sharpe_a").alias("sharpe"), F.col("win_a").alias("win_rate"),
        F.col("win_a").alias("active_win_rate"), F.col("pf_a").alias("profit_factor"),
    )
    gated = row.select(
        F.lit("gated").alias("series"), F.col("n_g").alias("trades"),
        F.when(F.col("n") > 0, F.col("n_g") / F.col("n")).alias("selection_rate"),
        F.col("total_g").alias("total_pnl"), F.col("sharpe_g").alias("sharpe"), F.col("win_g").alias("win_rate"),
        F.col("active_win_g").alias("active_win_rate"), F.col("pf_g").alias("profit_factor"),
    )
    return baseline.unionByName(gated)


def _win(c):
    return F.when(c > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def sharpe_dispersion(suite: DataFrame, mean_bound: float = 0.5, sd_bound: float = 5.0) -> DataFrame:
    """Mean, sample deviation and range of fold Sharpe ratios, and an instability flag."""
    s = F.col("sharpe_ratio")
    return suite.agg(
        F.avg(s).alias("mean_sharpe"), F.stddev_samp(s).alias("sd_sharpe"), F.min(s).alias("min_sharpe"),
        F.max(s).alias("max_sharpe"),
    ).withColumn(
        "unstable",
        F.coalesce((F.abs(F.col("mean_sharpe")) < mean_bound) & (F.col("sd_sharpe") > sd_bound), F.lit(False)),
    )


def best_strategy_per_slot(
    predictions: DataFrame,
    time_col: str = "timestamp",
    id_col: str = "id",
    strategy: str = "strategy_permutation",
    predicted: str = "predicted_pnl",
    by_mean: bool = False,
) -> DataFrame:
    """Per (UTC weekday name, hour): the strategy of the single highest prediction.

    Ties go to the earliest (time, id).  ``by_mean`` picks the strategy with the
    highest mean prediction instead.  Aggregated partially, so a busy slot costs
    no more than a quiet one.
    """
    slotted = predictions.select(
        day_name(time_col).alias("day"), utc_hour(time_col).alias("hour"), strategy, predicted, time_col, id_col
    )
    if by_mean:
        means = slotted.groupBy("day", "hour", strategy).agg(F.avg(predicted).alias("_m"))
        best = means.groupBy("day", "hour").agg(
            F.max_by(F.struct(F.col(strategy), F.col("_m")), F.struct(F.col("_m"), F.col(strategy))).alias("_b")
        )
        return best.select("day", "hour", F.col(f"_b.{strategy}").alias("best_strategy"), F.col("_b._m").alias("best_prediction"))
    rank = F.struct(F.col(predicted), -F.unix_micros(F.col(time_col)), -F.col(id_col))
    best = slotted.groupBy("day", "hour").agg(
        F.max_by(F.struct(F.col(strategy), F.col(predicted)), rank).alias("_b")
    )
    return best.select(
        "day", "hour", F.col(f"_b.{strategy}").alias("best_strategy"), F.col(f"_b.{predicted}").alias("best_prediction")
    )


def best_strategy_grid(slots: DataFrame) -> DataFrame:
    """Slots as a weekday-by-hour grid, Monday first, columns h00 to h23 always present."""
    grid = slots.groupBy("day").pivot("hour", list(range(24))).agg(F.first("best_strategy"))
    order = F.create_map(*[x for i, d in enumerate(DAY_NAMES) for x in (F.lit(d), F.lit(i))])
    return grid.select(
        "day", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)]
    ).orderBy(F.element_at(order, F.col("day")))

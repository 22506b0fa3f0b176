"""Model jobs: features of stored trades, training, tuning, scoring and the walk-forward backtest."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import cleaning, encoding, evaluation, model, stability
from tapeline.operators import folds as fold_ops
from tapeline.operators.calendar import with_new_ids
from tapeline.operators.features import attach_latest_event
from tapeline.operators.ordered import global_position, group_rank
from tapeline.plans.load_jobs import NEW_TRADE_COLUMNS, enrich_trades, new_trades
from tapeline.plans.trade_jobs import write_table
from tapeline.session import new_run_dir
from tapeline.sources.tables import BURST_KEYS, read_calendar_store, read_trade_fills, read_trade_store

log = logging.getLogger(__name__)

# Columns whose scaling is saved with a model.
SCALED = ["price", "quantity"]


def model_name(data_dir: str) -> str:
    """The registry name of the PnL model trained on a data folder."""
    return "pnl-model-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def stored_trades_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_latest_event(read_trade_store(spark, data_dir), read_calendar_store(spark, data_dir))


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 features and PnL of every stored trade, materialised once."""
    table = encoding.feature_matrix(stored_trades_enriched(spark, data_dir), id_col="id")
    return table.checkpoint(eager=True)


def feature_state(enriched: DataFrame) -> dict[str, DataFrame]:
    """What new trades need to get the same features: the code of each event name, and how prices and quantities are scaled."""
    scaling = fold_ops.scaling_statistics(enriched.withColumn("all", F.lit(True)), SCALED, ["all"])
    return {"event_codes": group_rank(enriched, "event_name", "event_type_code"), "scaling": scaling}


def train_pnl_model_job(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> DataFrame:
    """Fits the default model on all stored trades and saves it with its feature state; returns in-sample predictions."""
    table = stored_feature_table(spark, data_dir)
    fitted = train_and_save(spark, data_dir, table, params)
    return model.predict(fitted, encoding.feature_target_split(table)[1]).select(
        "id", F.col("pnl").alias("actual_pnl"), "predicted_pnl"
    )


def train_and_save(
    spark: SparkSession, data_dir: str, table: DataFrame, params: model.GbtParams = model.GbtParams()
) -> model.PnlModel:
    """Fits a model on the feature table of all stored trades and saves it with its feature state."""
    cols, labelled = encoding.feature_target_split(table)
    fitted = model.train_model(labelled, cols, params)
    path = model.save_model(fitted, spark, model_name(data_dir), feature_state(stored_trades_enriched(spark, data_dir)))
    log.info("saved PnL model at %s", path)
    return fitted


def top_features_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The highest-gain features of the saved model of this data (trained first if none is saved)."""
    if model.latest_model_path(spark, model_name(data_dir)) is None:
        train_pnl_model_job(spark, data_dir)
    _, path = model.load_model(spark, model_name(data_dir))
    return model.top_features(spark.read.parquet(f"{path}/importances"), n)


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every stored trade with the saved model of this data (trained first if none is saved)."""
    table = stored_feature_table(spark, data_dir)
    if model.latest_model_path(spark, model_name(data_dir)) is None:
        train_and_save(spark, data_dir, table)
    fitted, _ = model.load_model(spark, model_name(data_dir))
    strategies = read_trade_store(spark, data_dir).select("id", "strategy_permutation")
    scored = model.predict(fitted, table.drop("strategy_permutation"))
    return scored.join(strategies, "id").select("id", "timestamp", "strategy_permutation", "predicted_pnl")


def score_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the log's trades that the store lacks with the saved model and feature state of this data, without fitting.

    Rolling and activity features look back on stored and new trades alike;
    event codes and scaling are the saved ones, whatever the new trades hold.
    An unknown or missing event has code -1.  A missing model is an error.
    """
    fitted, path = model.load_model(spark, model_name(data_dir))
    stored = read_trade_store(spark, data_dir)
    fresh = new_trades(cleaning.clean_trades(read_trade_fills(spark, data_dir)), stored)
    fresh = with_new_ids(fresh, stored.agg(F.max("id")).first()[0] or 0, ["timestamp", *BURST_KEYS])
    columns = ["id", *NEW_TRADE_COLUMNS]
    timeline = stored.select(*columns, F.lit(False).alias("is_new")).unionByName(fresh.select(*columns, F.lit(True).alias("is_new")))
    enriched = attach_latest_event(timeline, read_calendar_store(spark, data_dir))
    table = encoding.feature_matrix(enriched, id_col="id", keep=["is_new", *BURST_KEYS, "event_name"]).where("is_new")
    table = table.drop("event_type_code").join(spark.read.parquet(f"{path}/event_codes"), "event_name", "left")
    table = table.withColumn("event_type_code", F.coalesce("event_type_code", F.lit(-1)).cast("int"))
    # One row for all trades.
    table = table.withColumn("all", F.lit(True)).join(F.broadcast(spark.read.parquet(f"{path}/scaling")), "all", "left")
    scored = model.predict(fitted, table)
    return scored.select(
        "timestamp", "account", "simulation_id", "strategy_permutation", "direction", "event_type_code",
        *[fold_ops.scaled(c) for c in SCALED], "predicted_pnl",
    )


def score_new_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores trades not stored yet with the saved model of this data (trained first if none is saved)."""
    if model.latest_model_path(spark, model_name(data_dir)) is None:
        train_pnl_model_job(spark, data_dir)
    return score_new_trades(spark, data_dir)


def tuning_splits(table: DataFrame) -> DataFrame:
    """Three expanding row-count splits of a labelled feature table."""
    return fold_ops.time_series_split(table, ["timestamp", "id"])


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the 32-point grid over three expanding time splits of the stored trades."""
    cols, labelled = encoding.feature_target_split(stored_feature_table(spark, data_dir))
    return model.grid_search(tuning_splits(labelled), cols, model.grid_points())


def fit_folds(
    enriched: DataFrame,
    run_dir: str,
    train_days: float = 30,
    test_days: float = 7,
    tune_first_fold: bool = True,
    reuse_tuned: bool = False,
    params: model.GbtParams = model.GbtParams(),
    grid: dict | None = None,
) -> tuple[dict[int, model.PnlModel], DataFrame]:
    """A model per walk-forward fold, trained on the fold's training side only, and the test rows with their features.

    ``enriched`` holds trades with an ``id`` and their attached events.  The
    features of each side of each fold are built separately and written with
    their label; each fold's model is written too.  Fold 0 uses the grid-search
    winner over its own training rows; later folds use the default settings
    (``reuse_tuned`` gives them the winner too).  Fails when no fold exists.
    """
    plan = fold_ops.plan_folds(enriched, train_days=train_days, test_days=test_days)
    folded = fold_ops.assign_folds(enriched, plan)
    cols, labelled = encoding.feature_target_split(encoding.feature_matrix(folded, id_col="id", by=["fold", "role"]))
    labelled = write_table(labelled, f"{run_dir}/features")
    tuned = params
    if tune_first_fold:
        first_train = labelled.where((F.col("fold") == 0) & (F.col("role") == "train")).drop("fold", "role")
        points = model.grid_points(grid or model.GRID, params.seed)
        results = model.grid_search(tuning_splits(first_train), cols, points)
        tuned = model.best_params(results, params.seed)

    train, test = (labelled.where(F.col("role") == role) for role in ("train", "test"))
    ends, starts = train.groupBy("fold").agg(F.max("timestamp").alias("end")), test.groupBy("fold").agg(F.min("timestamp").alias("start"))
    if not ends.join(starts, "fold").where("end >= start").isEmpty():
        raise ValueError("a fold would train on a row of its test window")
    chosen = {f: tuned if f == 0 or reuse_tuned else params for f in range(plan.folds)}
    models = model.train_models(train, cols, chosen, "fold")
    if missing := set(range(plan.folds)) - set(models):
        raise ValueError(f"no labelled training rows in folds {sorted(missing)}")
    enriched.sparkSession.createDataFrame(
        [(f, bytearray(m.to_bytes())) for f, m in sorted(models.items())], "fold int, model binary"
    ).write.parquet(f"{run_dir}/models")
    return models, test


def backtest(enriched: DataFrame, run_dir: str, decimals: int | None = None, **settings) -> DataFrame:
    """Predictions of each fold's model for its test trades; writes them and the fold metrics with a MEAN row.

    ``settings`` are those of ``fit_folds``; ``decimals`` rounds the running
    sums of the drawdown.
    """
    models, test = fit_folds(enriched, run_dir, **settings)
    union = model.predict(models, test, key="fold")
    predictions = write_table(evaluation.prediction_table(union), f"{run_dir}/prediction_table")
    summary = evaluation.fold_summary(evaluation.fold_metric_suite(predictions, decimals=decimals))
    summary.write.parquet(f"{run_dir}/fold_metrics")
    return predictions


def walk_forward_backtest(spark: SparkSession, data_dir: str, run_dir: str, **settings) -> DataFrame:
    """The walk-forward backtest of the stored trades (see ``backtest``)."""
    return backtest(stored_trades_enriched(spark, data_dir), run_dir, **settings)


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward_backtest(spark, data_dir, new_run_dir(spark, "walk_forward_backtest"))


def research_run(spark: SparkSession, data_dir: str, run_dir: str, **settings) -> DataFrame:
    """The whole study, from the raw trade log and calendar feed to the metrics of each fold and their mean.

    Under ``run_dir`` it leaves every stage as a table: clean trades, the
    updated and the clean calendar, merged trades, features with their label,
    models, predictions, fold metrics, the best strategy of each weekday and
    hour, and the equity curves of all trades and of those the model picks.
    """
    merged = enrich_trades(spark, data_dir, run_dir)
    trades = global_position(merged, ["timestamp", *BURST_KEYS], "id")
    predictions = backtest(trades, run_dir, decimals=6, **settings)
    slots = evaluation.best_strategy_per_slot(predictions, "Timestamp", "id", "Strategy", "Predicted_PnL")
    write_table(slots, f"{run_dir}/best_strategies")
    gated = evaluation.gate_signal(predictions, "Actual_PnL", "Predicted_PnL")
    write_table(evaluation.equity_curve(gated, ["Timestamp", "id"], "Actual_PnL"), f"{run_dir}/equity_curves")
    return spark.read.parquet(f"{run_dir}/fold_metrics").where("fold != 'STD'").drop("folds")


def research_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research_run(spark, data_dir, new_run_dir(spark, "research_run"))


def feature_importance_by_fold(spark: SparkSession, data_dir: str, run_dir: str, **settings) -> DataFrame:
    """What each feature adds to the predictions of each fold; writes its mean and spread over the folds as ``importances``."""
    models, test = fit_folds(stored_trades_enriched(spark, data_dir), run_dir, **settings)
    by_fold = write_table(stability.shuffled_importance(models, test), f"{run_dir}/importances_by_fold")
    spread = by_fold.groupBy("feature").agg(
        F.avg("importance").alias("mean_importance"), F.stddev_samp("importance").alias("sd_importance"),
        F.min("importance").alias("min_importance"), F.max("importance").alias("max_importance"),
    )
    write_table(spread, f"{run_dir}/importances")
    return by_fold


def feature_importance_by_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance_by_fold(spark, data_dir, new_run_dir(spark, "feature_importance_by_fold"))

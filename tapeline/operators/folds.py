"""Walk-forward folds and row-count splits for validating models in time order.

Sliding folds: with t0 the first time, candidate k starts its test window at
s = t0 + train + k * test while s is not after the last time; train is
[s - train, s) (or [t0, s) when expanding) and test is [s, s + test).
Candidates with an empty side are skipped and the rest numbered from 0.

Each row finds its candidates by arithmetic and is copied once per window it
belongs to (about train/test + 1 times when sliding); the table of valid
folds has one row per candidate and is the only thing collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from tapeline.operators import features
from tapeline.operators.ordered import positions


@dataclass(frozen=True)
class FoldPlan:
    t0_us: int
    train_us: int
    test_us: int
    expanding: bool
    fold_of_candidate: dict[int, int]

    @property
    def folds(self) -> int:
        return len(self.fold_of_candidate)


def _candidate_rows(df: DataFrame, time_col: str, t0: int, k_max: int, train_us: int, test_us: int, expanding: bool) -> DataFrame:
    us = F.unix_micros(F.col(time_col))
    rel = us - F.lit(t0)
    test_k = F.floor((rel - F.lit(train_us)) / F.lit(test_us)).cast("long")
    train_lo = F.greatest(test_k + 1, F.lit(0)).cast("long")
    train_hi = F.lit(k_max) if expanding else F.least(F.floor(rel / F.lit(test_us)).cast("long"), F.lit(k_max))
    test_entry = F.when(
        (rel >= train_us) & (test_k <= k_max), F.array(F.struct(test_k.alias("k"), F.lit("test").alias("role")))
    ).otherwise(F.array().cast("array<struct<k:bigint,role:string>>"))
    train_entries = F.when(
        train_lo <= train_hi,
        F.transform(F.sequence(train_lo, train_hi.cast("long")), lambda k: F.struct(k.alias("k"), F.lit("train").alias("role"))),
    ).otherwise(F.array().cast("array<struct<k:bigint,role:string>>"))
    return df.withColumn("_entry", F.explode(F.concat(train_entries, test_entry))).select(
        "*", F.col("_entry.k").alias("_k"), F.col("_entry.role").alias("role")
    ).drop("_entry")


def plan_folds(
    df: DataFrame,
    time_col: str = "timestamp",
    train_days: float = 30,
    test_days: float = 7,
    expanding: bool = False,
) -> FoldPlan:
    """Finds the valid folds of ``df``; raises when there is none."""
    if train_days <= 0 or test_days <= 0:
        raise ValueError("train and test lengths must be positive")
    train_us = int(round(train_days * MICROS_PER_DAY))
    test_us = int(round(test_days * MICROS_PER_DAY))
    bounds = df.agg(
        F.min(F.unix_micros(F.col(time_col))).alias("lo"), F.max(F.unix_micros(F.col(time_col))).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        raise ValueError("no walk-forward fold: the input is empty")
    t0, t_last = int(bounds["lo"]), int(bounds["hi"])
    if t0 + train_us > t_last:
        raise ValueError("no walk-forward fold: the data span is shorter than one training window")
    k_max = (t_last - t0 - train_us) // test_us
    cands = _candidate_rows(df.select(time_col), time_col, t0, k_max, train_us, test_us, expanding)
    sides = (
        cands.groupBy("_k")
        .agg(F.count_if(F.col("role") == "train").alias("tr"), F.count_if(F.col("role") == "test").alias("te"))
        .where((F.col("tr") > 0) & (F.col("te") > 0))
        .select("_k")
        .collect()
    )
    valid = sorted(int(r["_k"]) for r in sides)
    if not valid:
        raise ValueError("no walk-forward fold has both training and test rows")
    return FoldPlan(t0, train_us, test_us, expanding, {k: i for i, k in enumerate(valid)})


def assign_folds(df: DataFrame, plan: FoldPlan, time_col: str = "timestamp") -> DataFrame:
    """One row per (fold, role, input row) for each window the row lies in."""
    k_max = max(plan.fold_of_candidate) if plan.fold_of_candidate else -1
    cands = _candidate_rows(df, time_col, plan.t0_us, k_max, plan.train_us, plan.test_us, plan.expanding)
    mapping = F.create_map(*[x for k, f in sorted(plan.fold_of_candidate.items()) for x in (F.lit(k), F.lit(f))])
    folded = cands.withColumn("fold", F.element_at(mapping, F.col("_k")).cast("int"))
    return folded.where(F.col("fold").isNotNull()).drop("_k")


def walk_forward_folds(
    df: DataFrame, time_col: str = "timestamp", train_days: float = 30, test_days: float = 7, expanding: bool = False
) -> DataFrame:
    return assign_folds(df, plan_folds(df, time_col, train_days, test_days, expanding), time_col)


def fold_bounds(folded: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Observed first and last time and row count of each side of each fold."""
    tr = F.col("role") == "train"
    te = F.col("role") == "test"
    t = F.col(time_col)
    return folded.groupBy("fold").agg(
        F.min(F.when(tr, t)).alias("train_start"),
        F.max(F.when(tr, t)).alias("train_end"),
        F.count_if(tr).alias("train_rows"),
        F.min(F.when(te, t)).alias("test_start"),
        F.max(F.when(te, t)).alias("test_end"),
        F.count_if(te).alias("test_rows"),
    )


def time_series_split(
    df: DataFrame, order: list[str], splits: int = 3, position: str = "position"
) -> DataFrame:
    """Expanding splits by row count: with m = n // (splits + 1), split j tests the m rows
    from n - (splits - j) * m and trains on every earlier row."""
    ranked, n = positions(df, order, position)
    m = n // (splits + 1)
    entries = []
    for j in range(splits):
        start = n - (splits - j) * m
        end = n - (splits - 1 - j) * m
        p = F.col(position)
        entries.append(
            F.when((p >= start) & (p < end), F.struct(F.lit(j).alias("split"), F.lit("test").alias("role"))).when(
                p < start, F.struct(F.lit(j).alias("split"), F.lit("train").alias("role"))
            )
        )
    placed = ranked.withColumn("_e", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return placed.select("*", F.col("_e.split").alias("split"), F.col("_e.role").alias("role")).drop("_e")


def scaling_statistics(train: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Mean and population deviation of each column per group: ``_mean_<column>``, ``_sd_<column>``.

    The deviation is null for a column with at most two distinct values, which
    is not scaled.  That is so if no value lies strictly between its least and
    its greatest, which needs no set of all values.
    """
    ends = train.groupBy(*keys).agg(*[f(c).alias(f"_{n}_{c}") for c in columns for n, f in (("min", F.min), ("max", F.max))])
    between = [F.bool_or((F.col(c) > F.col(f"_min_{c}")) & (F.col(c) < F.col(f"_max_{c}"))).alias(f"_more_{c}") for c in columns]
    sums = [f(c).alias(f"_{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    stats = train.join(ends, keys).groupBy(*keys).agg(*between, *sums)
    return stats.select(*keys, *[e for c in columns for e in (f"_mean_{c}", F.when(F.col(f"_more_{c}"), F.col(f"_sd_{c}")).alias(f"_sd_{c}"))])


def scaled(column: str) -> Column:
    """The column's z-score by the joined ``scaling_statistics``, or its value where it is not scaled."""
    z_score = (F.col(column) - F.col(f"_mean_{column}")) / F.col(f"_sd_{column}")
    return F.when(F.col(f"_sd_{column}") > 0, z_score).otherwise(F.col(column)).alias(f"{column}_scaled")


def standardize_by_fold(folded: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Z-scores ``columns`` with statistics of each fold's training rows.

    A column is scaled when its training rows hold more than two distinct
    values; otherwise it passes unchanged.  Nulls stay null.
    """
    keys = by if by is not None else ["fold"]
    stats = scaling_statistics(folded.where(F.col("role") == "train"), columns, keys)
    return folded.join(stats, keys, "left").select(*[folded[c] for c in folded.columns], *[scaled(c) for c in columns])


def _activity(trades: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    rolled = features.add_timeline_features(trades, by=by)
    return features.add_strategy_frequency(features.add_trade_frequency(rolled, by=by), by=by)


def warm_start_features(trades: DataFrame, train_days: float = 30, test_days: float = 7) -> DataFrame:
    """Rolling PnL and activity features of each fold's test trades, with windows that reach into its training trades.

    ``trades`` has ``id``, ``timestamp``, ``pnl`` and ``strategy_permutation``.
    Trades outside a fold's two windows don't count in it.  Both windows join
    without a gap, so a feature differs from that of the whole timeline only if
    it looks back past the start of the training window.  Features are
    therefore computed once for all folds, and again only for the few folds
    with hardly any training trades.
    """
    folded = walk_forward_folds(trades, train_days=train_days, test_days=test_days)
    hour = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR))
    train = folded.where(F.col("role") == "train").groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.min(hour).alias("first"), F.max(hour).alias("last")
    )
    # Too few trades for the longest window, none after the first clock hour, or less than a day of them.
    thin = (F.col("rows") < max(features.ROLLING_WINDOWS)) | (F.col("first") == F.col("last")) | F.lit(train_days < 1)
    thin_folds = [r["fold"] for r in train.where(thin).select("fold").collect()]
    again = F.col("fold").isin(thin_folds)
    test = folded.where((F.col("role") == "test") & ~again).select("fold", "id")
    usual = test.join(_activity(trades), "id")
    if not thin_folds:
        return usual
    return usual.unionByName(_activity(folded.where(again), ("fold",)).where(F.col("role") == "test").drop("role"), allowMissingColumns=True)

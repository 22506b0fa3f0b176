"""The feature matrix and its encodings: one-hot levels, alignment and label split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.operators import features as feat

PASSTHROUGH_FEATURES = ["price", "quantity", "forecast", "actual", "previous"]
EVENT_FEATURES = ["time_since_last_macro_event", "time_until_next_macro_event", "macro_surprise"]
ROLLING_FEATURES = [
    f"rolling_{kind}_{w}" for w in feat.ROLLING_WINDOWS for kind in ("avg_pnl", "volatility", "win_rate")
]
ACTIVITY_FEATURES = ["trade_frequency", "hourly_trade_count", "strategy_frequency"]
FEATURE_COLUMNS = (
    PASSTHROUGH_FEATURES
    + feat.TIME_FEATURES
    + EVENT_FEATURES
    + ROLLING_FEATURES
    + ACTIVITY_FEATURES
    + ["event_type_code"]
)
# Columns never used as features even when numeric.
DENY_FEATURES = {"pnl", "label", "row_id", "id", "fold", "timestamp", "account", "split", "position"}
OPTIONAL_INPUTS = {
    "price": T.DoubleType(),
    "quantity": T.DoubleType(),
    "forecast": T.DoubleType(),
    "actual": T.DoubleType(),
    "previous": T.DoubleType(),
    "macro_timestamp": T.TimestampType(),
    "event_name": T.StringType(),
    "strategy_permutation": T.StringType(),
}


def feature_matrix(
    merged: DataFrame,
    id_col: str = "row_id",
    time_col: str = "timestamp",
    keep: Sequence[str] = ("strategy_permutation", "account"),
    by: Sequence[str] = (),
    id_is_position: bool = False,
) -> DataFrame:
    """The 27 features and the PnL label of each merged trade.

    ``merged`` holds trades with their attached event (``macro_timestamp``,
    ``event_name``, readings); absent optional columns are taken as null.
    Windows and event codes are computed over the rows given, separately per
    ``by`` group; grouping by (fold, role) builds every walk-forward side at
    once, with windows restarting on each side as the walk-forward job requires.
    ``id_is_position`` says the id is already the zero-based position in
    (time, id) order (no ``by``), so the timeline pass reuses it.
    """
    if id_is_position and by:
        raise ValueError("an id can be the position only without groups")
    df = merged
    for name, dtype in OPTIONAL_INPUTS.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    df = feat.add_time_features(df, time_col)
    df = feat.add_event_features(df, time_col)
    df = feat.add_time_until_next_event(df, time_col, by=by)
    df = feat.add_timeline_features(
        df, order=(time_col, id_col), time_col=time_col, by=by, position=id_col if id_is_position else None
    )
    df = feat.add_trade_frequency(df, time_col, id_col, by=by)
    df = feat.add_strategy_frequency(df, time_col, id_col, by=by)
    df = feat.add_event_type_code(df, by=by)
    kept = [c for c in keep if c in df.columns and c not in (id_col, time_col)]
    return df.select(
        *by,
        id_col,
        time_col,
        *kept,
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        F.col("pnl").cast("double").alias("pnl"),
    )


def feature_target_split(table: DataFrame, label: str = "pnl", deny: Sequence[str] = ()) -> tuple[list[str], DataFrame]:
    """Feature columns (numeric and boolean, outside the deny list) and the table with ``label``."""
    denied = DENY_FEATURES | set(deny) | {label}
    numeric = (T.NumericType, T.BooleanType)
    cols = [f.name for f in table.schema.fields if isinstance(f.dataType, numeric) and f.name not in denied]
    return cols, table.withColumn("label", F.col(label).cast("double"))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column, found in one pass.

    They are collected because each becomes a column of its own; for
    vocabularies too large for that, ``align_folds`` gives rows instead.
    """
    found = df.agg(*[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]).first()
    return {c: found[c] for c in columns}


def indicator_names(column: str, levels: Sequence[str]) -> list[str]:
    """``<column>_<level>`` per level; levels that differ only in case get a numbered
    suffix, because Spark resolves column names without regard to case."""
    seen: dict[str, int] = {}
    names = []
    for i, v in enumerate(levels):
        name = f"{column}_{v}"
        key = name.lower()
        if key in seen:
            name = f"{name}__{i}"
        seen[key] = i
        names.append(name)
    return names


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_first: bool = True) -> DataFrame:
    """0/1 columns ``<column>_<level>`` per fitted level; the first sorted level is dropped.

    A null or unseen value gives all zeros.
    """
    out = df
    for c, lv in levels.items():
        names = indicator_names(c, lv)
        pairs = list(zip(lv, names))[1:] if drop_first else list(zip(lv, names))
        out = out.select(
            "*",
            *[F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(n) for v, n in pairs],
        )
    return out


def align_features(df: DataFrame, fitted_columns: Sequence[str] | None, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the fitted feature columns in fitted order; missing ones are 0.0, extras dropped."""
    if not fitted_columns:
        raise ValueError("features are not fitted: no fitted column list")
    present = set(df.columns)
    return df.select(
        *keep,
        *[(F.col(f"`{c}`").cast("double") if c in present else F.lit(0.0)).alias(c) for c in fitted_columns],
    )


def align_folds(folded: DataFrame, numeric: Sequence[str], categoricals: Sequence[str]) -> DataFrame:
    """Test rows of every fold with exactly the features fitted on the fold's training rows, one row per feature.

    Fitted features are the ``numeric`` columns and then one indicator per level
    of the training rows, sorted, without the first level of each column.  Test
    rows are encoded with their own levels, so the first of those is all zeros;
    a level that training lacks has no feature.  Returns ``fold``, ``id``,
    ``feature_index``, ``feature`` and ``value``.  All folds are fitted in one
    pass, whatever their number.
    """
    train, test = (folded.where(F.col("role") == role) for role in ("train", "test"))
    levels = F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("level"), F.lit(c).alias("column"))
        for i, c in enumerate(categoricals)
    ])
    seen = train.select("fold", F.inline(levels)).distinct()
    known = F.when(F.col("level").isNotNull(), F.struct("place", "level", "column"))
    fitted = seen.groupBy("fold").agg(F.sort_array(F.collect_list(known)).alias("all"))
    fitted = fitted.select("fold", F.expr("filter(all, (x, i) -> i > 0 and all[i - 1].place = x.place)").alias("fitted"))
    firsts = test.groupBy("fold").agg(*[F.min(c).alias(f"_first_{c}") for c in categoricals])

    own = F.array(*[F.when(F.col(c) != F.col(f"_first_{c}"), F.col(c).cast("string")) for c in categoricals])
    numbers = F.array(*[
        F.struct(F.lit(i).alias("feature_index"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(numeric)
    ])
    indicators = F.transform("fitted", lambda x, i: F.struct(
        (i + len(numeric)).alias("feature_index"), F.concat_ws("_", x["column"], x["level"]).alias("feature"),
        F.coalesce((x["level"] == F.get(own, x["place"])).cast("double"), F.lit(0.0)).alias("value"),
    ))
    return test.join(fitted, "fold").join(firsts, "fold").select("fold", "id", F.inline(F.concat(numbers, indicators)))

"""How a model's features hold up from fold to fold: drift of their values, and what each adds to the predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.model import PnlModel, feature_values
from tapeline.operators.ordered import auto_block_rows, positions, running_totals
from tapeline.session import materialize


def drift_by_fold(folded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per fold and feature, how far its distribution moved from the training to the test window.

    ``distance`` is the largest difference between the two windows' shares of
    values up to any value (the Kolmogorov-Smirnov distance), with values
    rounded to six decimals.  Null and NaN are missing: they count in
    ``train_missing`` and ``test_missing`` only.  The distance is null if a
    window has no values.

    Equal values are counted before they are ordered, and all features of all
    folds share one distributed order, so neither a common value nor a busy
    fold ends up in one task.
    """
    number = [F.round(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 6) for c in columns]
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in zip(columns, number)])
    sides = {side: F.count_if(F.col("role") == side).alias(side) for side in ("train", "test")}
    counts = folded.select("fold", "role", F.inline(entries)).groupBy("fold", "feature", "value").agg(*sides.values())
    counts = materialize(counts, "value-counts")

    known = F.col("value").isNotNull()
    totals = counts.groupBy("fold", "feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in sides],
        *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known") for side in sides],
    )
    ranked, n = positions(counts.where(known), ["fold", "feature", "value"], "_p")
    upto = running_totals(
        ranked, "_p", {f"{side}_upto": F.col(side) for side in sides}, ["fold", "feature"], auto_block_rows(folded.sparkSession, n)
    )
    train_share, test_share = (F.try_divide(f"{side}_upto", f"{side}_known") for side in sides)
    # One row per fold and feature, so this side is small.
    gaps = upto.join(F.broadcast(totals), ["fold", "feature"]).groupBy("fold", "feature")
    missing = [F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_known"), f"{side}_rows").alias(f"{side}_missing") for side in sides]
    return totals.join(gaps.agg(F.max(F.abs(train_share - test_share)).alias("distance")), ["fold", "feature"], "left").select(
        "fold", "feature", *missing, "distance"
    )


def shuffled_importance(models: dict[int, PnlModel], test: DataFrame, seed: int = 42) -> DataFrame:
    """Per fold and feature, how much the squared error of the fold's model grows when the feature is shuffled.

    ``test`` has ``fold``, ``id``, ``label`` and the models' features.  The test
    rows of a fold are put in a random order that ``seed`` fixes, as a ring, and
    each row takes the shuffled feature's value from the next one.  One join
    therefore serves all features.  ``importance`` is the mean squared error
    with the feature shuffled minus ``test_mse``; ``rank`` 1 is the highest in
    the fold, ties in order of name.
    """
    columns = next(iter(models.values())).columns
    own = [F.col(c).cast("double").alias(c) for c in columns]
    rows = test.where(F.col("label").isNotNull()).select("fold", "id", "label", *own)
    ranked, _ = positions(rows, ["fold", F.xxhash64(F.lit(seed), "id"), "id"], "_p")
    # One row per fold.
    ends = F.broadcast(ranked.groupBy("fold").agg(F.min("_p").alias("_first"), F.max("_p").alias("_last")))
    taker = F.when(F.col("_p") == F.col("_first"), F.col("_last")).otherwise(F.col("_p") - 1)
    others = [f"_other_{c}" for c in columns]
    given = ranked.join(ends, "fold").select(taker.alias("_p"), *[F.col(c).alias(o) for c, o in zip(columns, others)])

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                label = part["label"].to_numpy()
                margin, changes = models[int(fold)].trees.swapped_margins(feature_values(part, columns), feature_values(part, others))
                error = (margin - label) ** 2
                more = [np.sum((margin + change - label) ** 2 - error) for change in changes]
                yield pd.DataFrame({"fold": fold, "feature": columns, "error": error.sum(), "more": more, "rows": len(part)})

    # Rows of one fold together, so that each batch walks the trees of few models.
    pairs = ranked.join(given, "_p").drop("_p", "id").sortWithinPartitions("fold")
    summed = pairs.mapInPandas(errors, "fold int, feature string, error double, more double, rows long")
    # Rounding keeps the order in which sums were added out of the result.
    mean = {name: F.round(F.sum(source) / F.sum("rows"), 9).alias(name) for name, source in (("test_mse", "error"), ("importance", "more"))}
    per_feature = summed.groupBy("fold", "feature").agg(*mean.values())
    fold = Window.partitionBy("fold")
    return per_feature.select(
        "fold", "feature", F.max("test_mse").over(fold).alias("test_mse"), "importance",
        F.row_number().over(fold.orderBy(F.desc("importance"), "feature")).alias("rank"),
    )

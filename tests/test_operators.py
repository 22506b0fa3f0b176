"""Hand-worked cases and invariants of the operators, on rows built in each test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tapeline.operators import asof, cleaning, evaluation, features, folds, metrics, ordered
from tapeline.operators.encoding import align_features, align_folds, fit_levels, indicator_names, one_hot
from tapeline.sources.store import StoredTable
from tapeline.sources.tables import TRADE_STORE_SCHEMA, read_trade_csv
from tapeline.streaming import incremental
from tapeline.streaming.incremental import incremental_trade_load
from tapeline.streaming.loads import TRADE_STORE_KEY

T0 = dt.datetime(2024, 1, 15, 10, 0, 0)


def ts(minutes=0.0, ms=0.0):
    return T0 + dt.timedelta(minutes=minutes, milliseconds=ms)


def trades_df(spark, rows, schema="id long, timestamp timestamp, pnl double, strategy_permutation string"):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_position_is_independent_of_partitions(spark, partitions):
    rows = [(i, ts(minutes=(i * 7) % 13)) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp")
    got = {r["id"]: r["position"] for r in ordered.global_position(df, ["timestamp", "id"], "position", partitions).collect()}
    want = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_running_totals_carry_across_blocks(spark):
    rows = [(i, float(i % 5 - 2), "a" if i < 23 else "b") for i in range(40)]
    df = spark.createDataFrame(rows, "p long, v double, g string")
    got = ordered.running_totals(df, "p", {"cum": F.col("v")}, by=["g"], block_rows=4).collect()
    want, acc = {}, {}
    for p, v, g in rows:
        acc[g] = acc.get(g, 0.0) + v
        want[p] = acc[g]
    assert {r["p"]: r["cum"] for r in got} == want


HOUR_MS = 3_600_000


@pytest.mark.parametrize(
    "times,want",
    [
        ([0, 500, 1000, 1500.001], [1, 3]),
        # Over the edge of an hour, exactly the gap apart and just over it.
        ([HOUR_MS - 400, HOUR_MS + 100, HOUR_MS + 600], [3]),
        ([HOUR_MS - 400, HOUR_MS + 100.001], [1, 1]),
        # Several bursts in one hour, of which only the last continues.
        ([0, 5000, HOUR_MS - 900, HOUR_MS - 450, HOUR_MS, HOUR_MS + 9000], [1, 1, 1, 3]),
    ],
)
def test_bursts_chain_and_exact_gap(spark, times, want):
    rows = [("a", "s", "st", "buy", ts(ms=m), None, 1.0, None) for m in times]
    schema = "account string, simulation_id string, strategy_permutation string, direction string, time timestamp"
    fills = spark.createDataFrame(rows, f"{schema}, price double, quantity double, pnl double")
    got = cleaning.merge_fills(fills, 500).collect()
    assert sorted(r["lines"] for r in got) == want
    assert all(r["price"] is None and r["quantity"] == r["lines"] and r["pnl"] == 0 for r in got)


def test_a_burst_can_outlast_an_hour(spark):
    rows = [("a", "s", "st", "buy", ts(minutes=20 * n), 2.0, 1.0, 1.0) for n in range(10)]
    schema = "account string, simulation_id string, strategy_permutation string, direction string, time timestamp"
    fills = spark.createDataFrame(rows, f"{schema}, price double, quantity double, pnl double")
    (got,) = cleaning.merge_fills(fills, 20 * 60 * 1000).collect()
    assert (got["start"], got["last"], got["lines"], got["price"]) == (ts(), ts(minutes=180), 10, 2.0)


def _fill_lines(spark, rows):
    schema = (
        "line_id long, timestamp string, direction string, price double, quantity double, pnl double, "
        "strategy_permutation string, simulation_id string, account string, ingested_at timestamp"
    )
    return spark.createDataFrame([(i, *r, T0) for i, r in enumerate(rows)], schema)


def test_clean_trades_cases(spark):
    lines = _fill_lines(
        spark,
        [
            # A burst 300 ms apart: quantity 30, PnL 8, mean price 100.5.
            ("2024-01-15 10:00:00.000+00:00", "buy", 100.0, 10.0, 5.0, "s1", "sim", "acc"),
            ("2024-01-15 10:00:00.300+00:00", "buy", 101.0, 20.0, 3.0, "s1", "sim", "acc"),
            # An exact repeat counts once.
            ("2024-01-15 11:00:00+00:00", "sell", 50.0, 10.0, 1.0, "s1", "sim", "acc"),
            ("2024-01-15 11:00:00+00:00", "sell", 50.0, 10.0, 1.0, "s1", "sim", "acc"),
            # A lone trade with null PnL stays with PnL 0.
            ("2024-01-15 12:00:00+00:00", "sell", 70.0, 1.0, None, "s1", "sim", "acc"),
            # A null account is dropped; a null time is dropped.
            ("2024-01-15 13:00:00+00:00", "sell", 70.0, 1.0, 2.0, "s1", "sim", None),
            (None, "sell", 70.0, 1.0, 2.0, "s1", "sim", "acc"),
            # A NaN-priced lone fill has no price and is dropped.
            ("2024-01-15 14:00:00+00:00", "buy", float("nan"), 1.0, 2.0, "s1", "sim", "acc"),
        ],
    )
    got = sorted((r["timestamp"], r["price"], r["quantity"], r["pnl"]) for r in cleaning.clean_trades(lines).collect())
    assert got == [
        (dt.datetime(2024, 1, 15, 10, 0), 100.5, 30.0, 8.0),
        (dt.datetime(2024, 1, 15, 11, 0), 50.0, 10.0, 1.0),
        (dt.datetime(2024, 1, 15, 12, 0), 70.0, 1.0, 0.0),
    ]
    counts = {r["reason"]: r["count"] for r in cleaning.cleaning_rejects(lines)[0].collect()}
    assert counts == {"duplicate": 1, "null_time": 1, "null_key": 1, "no_price": 1}
    rejected = {r["reason"]: (r["line_id"], r["quantity"], r["account"]) for r in cleaning.rejected_lines(lines).collect()}
    assert rejected == {
        "duplicate": (3, 10.0, "acc"), "null_time": (6, 1.0, "acc"), "null_key": (5, 1.0, None), "no_price": (7, 1.0, "acc"),
    }
    assert cleaning.clean_trades(lines, account="acc").count() == 3
    assert cleaning.clean_trades(lines, account="other").count() == 0


def _slot_shuffles(df):
    """How often the executed plan of ``df`` shuffles by slots of time, and how often it reads such a shuffle again."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    again = sum("ReusedExchange" in step for step in plan)
    return sum("Exchange hashpartitioning" in step and "_slot" in step and "ReusedExchange" not in step for step in plan), again


def test_one_shuffle_of_the_lines_serves_repeats_and_bursts(spark):
    # One burst over the edge of an hour with a repeated line, and one inside an hour.
    times = ["10:59:59.900", "10:59:59.900", "11:00:00.100", "12:30:00"]
    lines = _fill_lines(spark, [(f"2024-01-15 {t}+00:00", "buy", 2.0, 1.0, 1.0, "s1", "sim", "acc") for t in times])
    bursts = cleaning.clean_bursts(lines)
    assert sorted((r["lines"], r["repeats"], r["quantity"]) for r in bursts.collect()) == [(1, 0, 1.0), (2, 1, 2.0)]
    assert _slot_shuffles(bursts) == (1, 1)


def test_rejected_lines_read_the_shuffle_of_the_bursts(spark):
    rows = [("10:59:59.900", 2.0), ("10:59:59.900", 2.0), ("11:00:00.100", 2.0), ("12:30:00", None), ("12:30:00", None)]
    lines = _fill_lines(spark, [(f"2024-01-15 {t}+00:00", "buy", price, 1.0, 1.0, "s1", "sim", "acc") for t, price in rows])
    rejected = cleaning.rejected_lines(lines)
    assert sorted((r["line_id"], r["reason"], r["burst"]) for r in rejected.collect()) == [
        (1, "duplicate", None), (3, "no_price", 3), (4, "duplicate", None),
    ]
    # The repeats, the bursts and those near an hour's end share one shuffle.
    assert _slot_shuffles(rejected)[1] == 2


def test_trade_files_without_line_numbers_can_be_cleaned(spark, tmp_path):
    fill = "2024-01-15T10:00:00{}+00:00,buy,{},1,2,s1,sim,acc"
    lines = [fill.format("", 100), fill.format("", 100), fill.format(".400", 102), fill.format(".950", 90)]
    header = "timestamp,direction,price,quantity,pnl,strategy_permutation,simulation_id,account"
    (tmp_path / "fills.csv").write_text("\n".join([header, *lines]))
    got = cleaning.clean_trades(read_trade_csv(spark, str(tmp_path))).collect()
    assert sorted((r["price"], r["quantity"], r["pnl"]) for r in got) == [(90.0, 1.0, 2.0), (101.0, 2.0, 4.0)]


def test_trades_split_over_arrival_windows_load_once(spark, tmp_path):
    fill = ("buy", 100.0, 1.0, 5.0, "s1", "sim", "acc")
    later = [T0 + dt.timedelta(days=7 * n) for n in range(4)]
    rows = [
        # One burst whose second fill arrives a week later, and a repeat of that fill two weeks later.
        ("2024-01-15 10:00:00.000+00:00", *fill, later[0]),
        ("2024-01-15 10:00:00.300+00:00", *fill, later[1]),
        ("2024-01-15 10:00:00.300+00:00", *fill, later[2]),
        ("2024-01-15 12:00:00+00:00", *fill, later[1]),
        ("2024-01-15 13:00:00+00:00", *fill, None),
        ("2024-01-15 14:00:00+00:00", *fill, later[3]),
    ]
    schema = _fill_lines(spark, []).schema
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    store = StoredTable(spark, TRADE_STORE_SCHEMA, None, str(tmp_path / "batches"))
    held = store.read().select(*TRADE_STORE_KEY)
    first = incremental_trade_load(lines, store, held, newest_is_complete=False)
    assert len(first) == 4 and store.row_count() == 3
    assert len(incremental_trade_load(lines, store, held)) == 1
    assert incremental_trade_load(lines, store, held) == []
    columns = ["timestamp", "price", "quantity", "pnl"]
    want = cleaning.clean_trades(lines).select(*columns).collect()
    assert sorted(store.read().select(*columns).collect()) == sorted(want) and len(want) == 4
    assert store.read().select("id").distinct().count() == 4


def test_all_arrival_windows_are_numbered_in_one_pass(spark, tmp_path, monkeypatch):
    rows = [(i, f"2024-03-{day:02d} 10:00:00", "buy", 1.0, 1.0, 1.0, "s", "m", f"a{i % 2}", dt.datetime(2024, 3, day, 11)) for i, day in enumerate([1, 20, 10, 10])]
    lines = spark.createDataFrame(
        rows, "line_id long, timestamp string, direction string, price double, quantity double, pnl double, "
        "strategy_permutation string, simulation_id string, account string, ingested_at timestamp",
    )
    store = StoredTable(spark, TRADE_STORE_SCHEMA, None, str(tmp_path / "batches"))
    passes, number = [], incremental.with_new_ids
    monkeypatch.setattr(incremental, "with_new_ids", lambda *given: passes.append(given) or number(*given))
    assert len(incremental_trade_load(lines, store, store.read().select(*TRADE_STORE_KEY))) == 3
    found = store.read().orderBy("id").select("id", F.day("timestamp"), "account").collect()
    assert [tuple(r) for r in found] == [(1, 1, "a0"), (2, 10, "a0"), (3, 10, "a1"), (4, 20, "a1")]
    assert len(passes) == 1


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "id long, timestamp timestamp, event_name string, country string, forecast double, actual double, "
        "previous double, importance string, timezone string"
    )


def test_asof_takes_latest_and_keeps_nulls(spark):
    ev = _events(
        spark,
        [
            (1, ts(0), "CPI", "US", 0.3, 0.4, 0.1, "high", "UTC"),
            (2, ts(60), "GDP", "US", None, 1.0, 0.5, "low", "UTC"),
            (3, ts(60), "FOMC", "US", 2.0, 2.5, 2.0, "high", "UTC"),
        ],
    )
    tr = spark.createDataFrame([(10, ts(-1)), (11, ts(0)), (12, ts(59)), (13, ts(600))], "id long, timestamp timestamp")
    got = {
        r["id"]: (r["event_name"], r["forecast"], r["nx"])
        for r in features.attach_latest_event(tr, ev, next_release="nx").collect()
    }
    assert got == {
        10: (None, None, ts(0)),
        11: ("CPI", 0.3, ts(60)),
        12: ("CPI", 0.3, ts(60)),
        13: ("FOMC", 2.0, None),
    }
    # The latest event's null forecast is not filled from an older event.
    ev2 = _events(spark, [(1, ts(0), "A", "", 5.0, 1.0, 1.0, "l", "UTC"), (2, ts(30), "B", "", None, 1.0, 1.0, "l", "UTC")])
    tr2 = spark.createDataFrame([(1, ts(45))], "id long, timestamp timestamp")
    assert features.attach_latest_event(tr2, ev2).first()["forecast"] is None


def test_asof_shuffle_path_matches_broadcast(spark):
    ev = _events(spark, [(i, ts(i * 37), f"E{i % 3}", "", float(i), None, None, "low", "UTC") for i in range(20)])
    tr = spark.createDataFrame([(i, ts(i * 11.5)) for i in range(80)], "id long, timestamp timestamp")
    fields = {"event_name": "event_name", "forecast": "forecast"}
    a = asof.asof_backward(tr, ev, "timestamp", "timestamp", "id", fields, broadcast_rows=10**9).collect()
    b = asof.asof_backward(tr, ev, "timestamp", "timestamp", "id", fields, broadcast_rows=0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_time_until_next_matched_event(spark):
    # Events at 10:00, 11:00 and 12:00; trades at 10:30 and 12:30.
    ev = _events(spark, [(i, ts(60 * i), "E", "", None, None, None, "l", "UTC") for i in range(3)])
    tr = spark.createDataFrame([(1, ts(30)), (2, ts(150))], "id long, timestamp timestamp")
    enriched = features.attach_latest_event(tr, ev, next_release="nx")
    got = {r["id"]: (r["u"], r["n"]) for r in features.add_time_until_next_event(enriched, out="u").select(
        "id", "u", features.seconds_between("nx", "timestamp").alias("n")).collect()}
    assert got == {1: (5400.0, 1800.0), 2: (None, None)}


@pytest.mark.parametrize("block_rows", [20, 21, 1000])
def test_rolling_features(spark, block_rows):
    pnl = [1.0, 3.0, -2.0] + [float((i * 7) % 11 - 5) for i in range(60)]
    df = trades_df(spark, [(i, ts(i), p, "s") for i, p in enumerate(pnl)])
    got = {r["id"]: r for r in features.add_rolling_pnl(df, block_rows=block_rows).collect()}
    for i in range(len(pnl)):
        for w in (5, 10, 20):
            frame = pnl[max(0, i - w):i]
            mean = sum(frame) / len(frame) if frame else None
            sd = math.sqrt(sum((x - mean) ** 2 for x in frame) / (len(frame) - 1)) if len(frame) >= 2 else None
            wr = sum(1 for x in frame if x > 0) / min(i + 1, w) if i > 0 else None
            r = got[i]
            for key, want in ((f"rolling_avg_pnl_{w}", mean), (f"rolling_volatility_{w}", sd), (f"rolling_win_rate_{w}", wr)):
                if want is None:
                    assert r[key] is None
                else:
                    assert r[key] == pytest.approx(want)
    assert got[2]["rolling_volatility_5"] == pytest.approx(1.414214, abs=1e-6)


def test_look_back_counts_equal_a_count_row_by_row(spark):
    rows = [(i, ("a", "b", None)[i % 3], (i * 7919) % 600 - 300) for i in range(240)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    for span in (1, 50, 5000):
        got = {r["id"]: r["n"] for r in ordered.count_in_lookback(df, ["g"], "t", ["id"], span, "n").collect()}
        assert got == {i: sum(h == g and t - span <= u and (u, j) < (t, i) for j, h, u in rows) for i, g, t in rows}


def test_trade_and_hourly_counts(spark):
    # Trades at 10:00, 10:00, 11:00 and 11:00:01 give 0, 1, 2, 1.
    df = trades_df(spark, [(1, ts(0), 1.0, "a"), (2, ts(0), 1.0, "b"), (3, ts(60), 1.0, "a"), (4, ts(60, 1000), 1.0, None)])
    got = {r["id"]: r["trade_frequency"] for r in features.add_trade_frequency(df).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 1}
    sf = {r["id"]: r["strategy_frequency"] for r in features.add_strategy_frequency(df).collect()}
    assert sf == {1: 0, 2: 0, 3: 1, 4: 0}
    # Three trades in one hour and two in the next give 0, 0, 1, 2, 0.
    h = trades_df(spark, [(i, ts(m), 0.0, "s") for i, m in enumerate([0, 10, 20, 60, 70])])
    got_h = [r["hourly_trade_count"] for r in features.add_hourly_trade_count(h, block_rows=2).orderBy("id").collect()]
    assert got_h == [0, 0, 1, 2, 0]


@pytest.mark.parametrize(
    "pnl,want", [([1, 2, 3], 0.0), ([1, 2, -3, 4], -1.0), ([1, -5], -5.0), ([0, -2], -2.0), ([-1, -2, -3], 0.0)]
)
def test_max_drawdown_cases(spark, pnl, want):
    df = trades_df(spark, [(i, ts(i), float(p), "s") for i, p in enumerate(pnl)])
    assert metrics.max_drawdown(df, block_rows=2).first()["max_drawdown"] == pytest.approx(want)


def test_drawdown_of_a_large_group_spans_blocks(spark):
    pnl = [float((i * 13) % 17 - 8) for i in range(200)]
    df = trades_df(spark, [(i, ts(i), p, "s") for i, p in enumerate(pnl)]).withColumn("account", F.lit("hot"))
    c = peak = None
    worst = None
    for p in pnl:
        c = p if c is None else c + p
        peak = c if peak is None else max(peak, c)
        d = (c - peak) / (peak if peak != 0 else 1)
        worst = d if worst is None else min(worst, d)
    got = metrics.max_drawdown(df, ["account"], block_rows=7).first()["max_drawdown"]
    assert got == pytest.approx(worst)


def test_ratios_and_profit_factor(spark):
    days = [1.0, -0.5, 0.5, 0.0, 1.0]
    df = trades_df(spark, [(i, dt.datetime(2024, 1, 1 + i, 12), p, "s") for i, p in enumerate(days)])
    r = metrics.daily_ratios(df, factor=1).first()
    assert r["sharpe_ratio"] == pytest.approx(0.685994, abs=1e-6)
    assert r["sortino_ratio"] == 0.0
    pf = trades_df(spark, [(i, ts(i), p, "s") for i, p in enumerate([10.0, -5.0, 3.0, -2.0])])
    assert metrics.profit_factor(pf).first()["profit_factor"] == pytest.approx(13 / 7)
    gains = trades_df(spark, [(1, ts(0), 5.0, "s")])
    assert metrics.profit_factor(gains).first()["profit_factor"] == 999.0
    flat = trades_df(spark, [(i, dt.datetime(2024, 1, 1 + i), 5.0, "s") for i in range(3)])
    assert metrics.daily_ratios(flat).first()["sharpe_ratio"] == 0.0


def test_regression_metrics_cases(spark):
    df = spark.createDataFrame([(float(x), float(x)) for x in range(1, 6)], "a double, p double")
    r = metrics.regression_metrics(df, "a", "p").first()
    assert (r["rmse"], r["mae"], r["r2"]) == (0.0, 0.0, 1.0)
    r2 = metrics.regression_metrics(spark.createDataFrame([(5.0, 3.0)], "a double, p double"), "a", "p").first()
    assert (r2["rmse"], r2["mae"], r2["r2"]) == (2.0, 2.0, 0.0)


def test_folds_and_splits(spark):
    # 100 days of 5 trades, half-hourly from 09:00; 30/7 gives 10 folds of 150 and 35 rows.
    rows = [(d * 5 + k, dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=d, minutes=30 * k)) for d in range(100) for k in range(5)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp")
    b = folds.fold_bounds(folds.walk_forward_folds(df)).orderBy("fold").collect()
    assert len(b) == 10
    assert {(r["train_rows"], r["test_rows"]) for r in b} == {(150, 35)}
    with pytest.raises(ValueError):
        folds.walk_forward_folds(df.where(F.col("id") < 25))
    ten = spark.createDataFrame([(i, ts(i)) for i in range(10)], "id long, timestamp timestamp")
    s = folds.time_series_split(ten, ["timestamp", "id"])
    tests = sorted((r["split"], r["position"]) for r in s.where("role = 'test'").collect())
    assert tests == [(0, 4), (0, 5), (1, 6), (1, 7), (2, 8), (2, 9)]


def test_standardize_uses_training_statistics(spark):
    df = spark.createDataFrame(
        [(0, "train", 1, 1.0, 0.0), (0, "train", 2, 2.0, 1.0), (0, "train", 3, 3.0, 0.0), (0, "test", 4, 4.0, 1.0)],
        "fold int, role string, id long, x double, flag double",
    )
    got = {r["id"]: (r["x_scaled"], r["flag_scaled"]) for r in folds.standardize_by_fold(df, ["x", "flag"]).collect()}
    assert got[4][0] == pytest.approx(2.449490, abs=1e-6)
    assert got[4][1] == 1.0


def test_one_hot_and_align(spark):
    df = spark.createDataFrame([(1, "buy"), (2, "SELL"), (3, None), (4, "sell")], "id long, d string")
    enc = one_hot(df, {"d": ["SELL", "buy", "sell"]})
    names = indicator_names("d", ["SELL", "buy", "sell"])
    assert names == ["d_SELL", "d_buy", "d_sell__2"]
    rows = {r["id"]: (r["d_buy"], r["d_sell__2"]) for r in enc.collect()}
    assert rows == {1: (1, 0), 2: (0, 0), 3: (0, 0), 4: (0, 1)}
    aligned = align_features(enc, ["d_sell__2", "missing"], keep=["id"])
    assert aligned.columns == ["id", "d_sell__2", "missing"]
    assert {r["missing"] for r in aligned.collect()} == {0.0}
    with pytest.raises(ValueError):
        align_features(enc, [])


def test_one_hot_takes_many_levels(spark):
    df = spark.range(1500).select("id", F.format_string("v%04d", "id").alias("c"))
    levels = fit_levels(df, ["c"])
    assert len(levels["c"]) == 1500
    (row,) = one_hot(df.where("id = 1499"), levels).collect()
    assert row["c_v1499"] == 1 and sum(row[2:]) == 1 and len(row) == 1501


def test_folds_align_to_training_levels(spark):
    rows = [
        (0, "train", 1, 1.0, "a"), (0, "train", 2, 1.0, "b"), (0, "train", 3, 1.0, "d"), (0, "train", 4, 1.0, None),
        (0, "test", 5, 2.0, "b"), (0, "test", 6, None, "c"), (0, "test", 7, 4.0, "d"),
        (1, "train", 5, 2.0, None), (1, "test", 6, 3.0, "c"),
    ]
    df = spark.createDataFrame(rows, "fold int, role string, id long, price double, side string")
    got = {}
    for r in align_folds(df, ["price"], ["side"]).orderBy("fold", "id", "feature_index").collect():
        got.setdefault((r["fold"], r["id"]), []).append((r["feature"], r["value"]))
    # Level b is the first of the test rows and so has no indicator there; c is unknown to training.
    assert got == {
        (0, 5): [("price", 2.0), ("side_b", 0.0), ("side_d", 0.0)],
        (0, 6): [("price", None), ("side_b", 0.0), ("side_d", 0.0)],
        (0, 7): [("price", 4.0), ("side_b", 0.0), ("side_d", 1.0)],
        (1, 6): [("price", 3.0)],
    }


def test_best_strategy_per_slot(spark):
    # In one slot, strategy a predicts 10 and -10 and b predicts 4: a, or b by mean.
    df = spark.createDataFrame(
        [(1, ts(0), "a", 10.0), (2, ts(1), "a", -10.0), (3, ts(2), "b", 4.0), (4, ts(3), "c", 10.0)],
        "id long, timestamp timestamp, strategy_permutation string, predicted_pnl double",
    )
    assert evaluation.best_strategy_per_slot(df).first()["best_strategy"] == "a"
    assert evaluation.best_strategy_per_slot(df, by_mean=True).first()["best_strategy"] == "c"


def test_equity_curve_peaks(spark):
    # 25 hourly rows of +1 then 25 of -0.5, predicted 0.5: both curves peak at 25 and end at 12.5.
    rows = [(i, T0 + dt.timedelta(hours=i), 1.0 if i < 25 else -0.5, 0.5) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp, actual_pnl double, predicted_pnl double")
    curve = evaluation.equity_curve(evaluation.gate_signal(df), block_rows=8).orderBy("id").collect()
    assert max(r["cumulative_pnl"] for r in curve) == 25.0
    assert curve[-1]["cumulative_pnl"] == 12.5 and curve[-1]["cumulative_gated_pnl"] == 12.5


def test_revision_audit_cases(spark):
    from tapeline.operators.calendar import revision_audit

    schema = (
        "record_id long, fetched_at timestamp, timestamp timestamp, event_name string, country string, "
        "forecast double, actual double, previous double, importance string, timezone string"
    )
    cpi, gdp, nfp = ts(), ts(minutes=60), ts(minutes=120)
    feed = spark.createDataFrame(
        [
            # CPI fetched three times: no actual, then 0.3, then revised to 0.4; the
            # last two fetches share an instant and record_id decides the order.
            (3, ts(-5), cpi, "CPI", "US", 0.2, None, 0.1, "high", "UTC"),
            (1, ts(1), cpi, "CPI", "US", 0.2, 0.3, 0.1, "high", "UTC"),
            (2, ts(1), cpi, "CPI", "US", 0.25, 0.4, 0.1, "high", "UTC"),
            # The same name and instant in a second country shares the stored key.
            (4, ts(2), cpi, "CPI", "EU", None, 0.3, None, "high", "UTC"),
            # GDP stored with the actual of its only fetch.
            (5, ts(61), gdp, "GDP", "", 1.0, 2.0, 1.5, "low", "UTC"),
            # Payrolls never stored, actual unknown.
            (6, ts(100), nfp, "Nonfarm Payrolls", "US", 150.0, None, None, "high", "UTC"),
        ],
        schema,
    )
    stored = spark.createDataFrame(
        [
            (10, cpi, "CPI", "US", 0.2, 0.3, 0.1, "high", "UTC", ts(2)),
            (11, gdp, "GDP", "", 1.0, 2.0, 1.5, "low", "UTC", ts(62)),
            # A repeated key: the lowest id is the stored row.
            (12, gdp, "GDP", "", 1.0, 9.0, 1.5, "low", "UTC", ts(63)),
        ],
        "id long, timestamp timestamp, event_name string, country string, forecast double, actual double, "
        "previous double, importance string, timezone string, created_at timestamp",
    )
    got = {(r["event_name"], r["country"]): r.asDict() for r in revision_audit(feed, stored).collect()}
    assert len(got) == 4
    us = got[("CPI", "US")]
    assert us["fetches"] == 3 and us["first_fetched_at"] == ts(-5) and us["last_fetched_at"] == ts(1)
    assert (us["first_actual"], us["final_actual"], us["actual_revised"]) == (None, 0.4, True)
    assert (us["first_forecast"], us["final_forecast"], us["forecast_revised"]) == (0.2, 0.25, True)
    assert (us["stored_actual"], us["stale"]) == (0.3, True)
    eu = got[("CPI", "EU")]
    assert (eu["fetches"], eu["actual_revised"], eu["forecast_revised"]) == (1, False, False)
    assert (eu["stored_actual"], eu["stale"]) == (0.3, False)
    g = got[("GDP", "")]
    assert (g["final_actual"], g["stored_actual"], g["stale"]) == (2.0, 2.0, False)
    n = got[("Nonfarm Payrolls", "US")]
    assert (n["final_actual"], n["stored_actual"], n["stale"]) == (None, None, None)


def test_arrival_delay_bands_and_edges(spark):
    schema = (
        "line_id long, timestamp string, direction string, price double, quantity double, pnl double, "
        "strategy_permutation string, simulation_id string, account string, ingested_at timestamp"
    )
    fill = "2024-01-15T10:00:00Z"
    def line(i, text, arrived):
        return (i, text, "buy", 1.0, 1.0, 0.0, "s", "sim", "a", arrived)
    rows = [
        line(1, fill, ts(ms=-1)),                                  # arrived before its fill time
        line(2, fill, ts(ms=1000)),                                # exactly one second
        line(3, fill, ts(ms=1000) + dt.timedelta(microseconds=1)),  # just over a second
        line(4, fill, ts(minutes=60)),                             # exactly one hour
        line(5, fill, ts(minutes=24 * 60)),                        # exactly one day
        line(6, fill, ts(minutes=24 * 60 + 1)),                    # over a day
        line(7, "2024-01-15 11:00:00+01:00", ts()),                # the same instant with an offset
        line(8, None, ts()),                                       # no fill time
        line(9, fill, None),                                       # no arrival time
    ]
    got = {r["fill_date"]: r.asDict() for r in cleaning.arrival_delay_profile(spark.createDataFrame(rows, schema)).collect()}
    day = got[dt.date(2024, 1, 15)]
    assert day["lines"] == 8
    assert [day[k] for k in ["early", "within_1s", "within_1m", "within_1h", "within_1d", "later", "unknown"]] == [
        1, 2, 1, 1, 1, 1, 1
    ]
    assert day["max_delay_seconds"] == 24 * 3600 + 60
    assert got[None]["lines"] == 1 and got[None]["unknown"] == 1


@pytest.mark.parametrize("group_bound", [0, 200_000])
def test_grouped_rolling_restarts_per_group_with_or_without_broadcast(spark, monkeypatch, group_bound):
    monkeypatch.setattr(features, "BROADCAST_GROUP_ROWS", group_bound)
    rows = [(i, ts(i), float(i % 4 - 1), "ab"[i % 2]) for i in range(30)]
    df = trades_df(spark, rows)
    got = {r["id"]: r for r in features.add_rolling_pnl(df, by=["strategy_permutation"]).collect()}
    for g in "ab":
        seq = [(i, p) for i, _, p, s in rows if s == g]
        for k, (i, _) in enumerate(seq):
            frame = [p for _, p in seq[max(0, k - 5):k]]
            want = sum(frame) / len(frame) if frame else None
            assert got[i]["rolling_avg_pnl_5"] == (pytest.approx(want) if frame else None)


def test_records_count_only_once_they_are_known(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def at():
        return start + dt.timedelta(minutes=draw.randrange(3_000))

    records = [(i, at(), at(), float(i)) for i in range(300)] + [(900, None, at(), 0.0), (901, at(), None, 0.0)]
    trades = [(i, at() - dt.timedelta(minutes=5)) for i in range(400)]
    frame = spark.createDataFrame(records, "record_id long, released timestamp, fetched timestamp, value double")
    left = spark.createDataFrame(trades, "id long, timestamp timestamp")
    fields = {"record": "record_id", "reading": "value"}
    got = {r["id"]: r["record"] for r in asof.asof_as_known(left, frame, "timestamp", "released", "fetched", "record_id", fields).collect()}
    for i, time in trades:
        known = [r for r in records if r[1] and r[2] and r[1] <= time and r[2] <= time]
        assert got[i] == (max(known, key=lambda r: (r[1], r[2], r[0]))[0] if known else None)
    # Whatever is fetched after a moment leaves the rows before it as they are.
    cut = start + dt.timedelta(minutes=1_500)
    early = asof.asof_as_known(left, frame.where(F.col("fetched") <= F.lit(cut)), "timestamp", "released", "fetched", "record_id", fields)
    assert all(r["record"] == got[r["id"]] for r in early.where(F.col("timestamp") <= F.lit(cut)).collect())


def test_warm_start_features_do_not_reach_past_a_folds_start(spark):
    draw = random.Random(9)
    rows = [(i, ts(minutes=draw.choice([60, 400]) * draw.randrange(100) + draw.randrange(3)), float(draw.randrange(-3, 4)), draw.choice("ab")) for i in range(300)]
    trades = trades_df(spark, rows)
    columns = ["fold", "id", "rolling_avg_pnl_20", "rolling_win_rate_20", "trade_frequency", "hourly_trade_count", "strategy_frequency"]
    for days in (2, 0.2):
        got = folds.warm_start_features(trades, days, 1).select(columns).collect()
        whole = folds._activity(folds.walk_forward_folds(trades, train_days=days, test_days=1), ("fold",))
        want = whole.where("role = 'test'").select(columns).collect()
        assert len(want) > 50 and sorted(map(str, got)) == sorted(map(str, want))

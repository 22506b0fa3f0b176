"""Trade logs in CSV files read exactly, whatever their text holds and however Spark cuts the files."""

import csv
import os
import random

import pytest

from tapeline.plans import trade_jobs
from tapeline.sources.csv_text import read_csv_text
from tapeline.sources.tables import TRADE_FIELDS, read_trade_csv


def _write(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [128 << 20, 700])
def test_text_survives_whatever_block_a_line_falls_into(spark, tmp_path, end, block_bytes):
    draw = random.Random(5)
    pieces = ["a", " ", ",", '"', "\n", "\r\n", "é", "\\", "'", "x y", "\t"]
    rows = [[str(i), "".join(draw.choice(pieces) for _ in range(draw.choice([0, 3, 8]))), "end"] for i in range(400)]
    rows[200][1] = "line\n" * 600
    _write(tmp_path / "log.csv", ["i", "odd, name", "z"], rows, end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = {r["i"]: (r["odd, name"], r["z"]) for r in read_csv_text(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: (text or None, z) for i, text, z in rows}


def test_null_words_quoted_or_not_are_null_and_other_text_is_kept(spark, tmp_path):
    fields = ["strategy_permutation", "timestamp", "direction", "price", "quantity", "pnl", "extra", "simulation_id", "account"]
    rows = [['a "b", c', "2024-01-02T10:00:00Z", " buy ", "0.1234567890123456", "-1.#IND", "NA", "x", "-1.#IND", "one\ntwo"]]
    _write(tmp_path / "log.csv", fields, rows)
    with open(tmp_path / "log.csv", "a") as out:
        out.write('"NULL",,"",1.#QNAN,2,None,x,"n/a","none"\n')
    first, second = sorted(read_trade_csv(spark, str(tmp_path / "log.csv")).select(*TRADE_FIELDS).collect(), key=lambda r: r["account"] != "one\ntwo")
    assert tuple(first) == ("2024-01-02T10:00:00Z", " buy ", 0.1234567890123456, None, None, 'a "b", c', None, "one\ntwo")
    assert tuple(second) == (None, None, None, 2.0, None, None, None, "none")


def test_a_csv_log_cleans_like_the_table_it_came_from(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = spark.read.parquet(f"{data}/trade_fills.parquet").select(*reversed(TRADE_FIELDS))
    lines.write.option("header", True).option("escape", '"').csv(str(tmp_path / "log"))
    got, want = trade_jobs.clean_trade_csv(spark, str(tmp_path / "log")), trade_jobs.clean_trades_job(spark, data)
    keys = ["account", "simulation_id", "strategy_permutation", "direction", "timestamp"]
    pairs = want.join(got.withColumnRenamed("pnl", "p").withColumnRenamed("price", "q"), keys)
    assert got.count() == want.count() == pairs.where("abs(pnl - p) < 1e-9 and abs(price - q) < 1e-9").count()


def test_missing_columns_files_and_odd_times_are_errors(spark, tmp_path):
    _write(tmp_path / "short.csv", TRADE_FIELDS[1:], [])
    with pytest.raises(ValueError, match="timestamp"):
        read_trade_csv(spark, str(tmp_path / "short.csv"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_trade_csv(spark, str(tmp_path / "none.csv"))
    _write(tmp_path / "odd.csv", TRADE_FIELDS, [["yesterday", "buy", 1, 1, 1, "s", "i", "a"]])
    with pytest.raises(Exception, match="timestamp"):
        trade_jobs.clean_trade_csv(spark, str(tmp_path / "odd.csv"))

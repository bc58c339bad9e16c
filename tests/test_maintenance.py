"""Keeping the price table in order: repair, compaction and the submitted load. Lines, runs and
prices are made up for the tests."""

import datetime
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from compare import duck
from quotelake import submit_load
from quotelake.plans import loading, repair
from quotelake.plans.jobs import LOAD_LANDED_RUNS_SQL
from quotelake.schemas import PRICE_COLUMNS, PRICE_DDL
from quotelake.sources import table as tables
from quotelake.sources.workspace import scratch_path

DAY, OTHER = datetime.date(2024, 6, 14), datetime.date(2024, 6, 15)
NOON = datetime.datetime(2024, 6, 14, 12)
REPO = os.path.dirname(os.path.dirname(os.path.abspath(tables.__file__)))


def prices_of(spark, *rows):
    """(id, api_timestamp, hour of its load, date)"""
    return spark.createDataFrame([(i, "s", "n", 1.0, 1.0, 1.0, ts, NOON + datetime.timedelta(hours=hour), day)
                                  for i, ts, hour, day in rows], PRICE_DDL)


def line(stamp, *ids):
    return '{"data":[%s],"timestamp":%d}' % (",".join('{"id":"%s"}' % i for i in ids), stamp)


def content(spark, table):
    rows = spark.table(table).select("ingestion_date", "api_timestamp", "id", "ingestion_time").collect()
    return sorted((str(d), ts or 0, i, t.hour) for d, ts, i, t in rows)


@pytest.fixture
def damaged(spark):
    """Snapshot 1 was appended twice, 2 in part, 3 is missing and 4 is whole; 5 has no date."""
    table = loading.new_price_table(spark, prices_of(
        spark, ("a", 1, 0, DAY), ("b", 1, 0, DAY), ("a", 1, 1, DAY), ("b", 1, 1, DAY), ("a", 2, 2, DAY),
        ("x", None, 3, DAY), ("d", 4, 4, OTHER), ("n", 5, 5, None), ("n", 5, 6, None)))
    rows = [("p1", "2024-06-14", line(1, "a", "b")), ("p2", "2024-06-14", line(2, "a")), ("p2", "2024-06-14", line(2, "c")),
            ("p3", "2024-06-01", line(3, "q")), ("p4", "2024-06-15", line(4, "d")), ("p5", "nonsense", line(6, "z")), ("p6", "2024-06-14", "{")]
    lines = spark.createDataFrame(rows, "path string, dt string, value string")
    runs = spark.createDataFrame([(1, "p3", "2024-06-15"), (2, "p3", "2024-06-16"), (3, None, "2024-06-14")],
                                 "run_id long, raw_path string, logical_date string")
    return table, lines, runs


REPAIRED = [("2024-06-14", 0, "x", 15), ("2024-06-14", 1, "a", 12), ("2024-06-14", 1, "b", 12), ("2024-06-14", 2, "a", 23),
            ("2024-06-14", 2, "c", 23), ("2024-06-15", 3, "q", 23), ("2024-06-15", 4, "d", 16), ("None", 5, "n", 17)]


def test_repair_touches_only_snapshots_that_differ(spark, damaged):
    table, lines, runs = damaged
    added = repair.repair(spark, table, lines, runs, NOON.replace(hour=23))
    assert sorted(tuple(r) for r in added.collect()) == [(DAY, 2), (OTHER, 1)]
    assert content(spark, table) == REPAIRED
    files = set(spark.table(table).inputFiles())
    assert repair.repair(spark, table, lines, runs).collect() == []
    assert content(spark, table) == REPAIRED and set(spark.table(table).inputFiles()) == files


def test_a_repair_cut_off_between_dates_is_finished_by_the_next(spark, damaged, monkeypatch):
    table, lines, runs = damaged
    point, done = tables.point_partition, []

    def stop_after_one(*args):
        if done:
            raise InterruptedError
        done.append(point(*args))

    monkeypatch.setattr(tables, "point_partition", stop_after_one)
    with pytest.raises(InterruptedError):
        repair.repair(spark, table, lines, runs, NOON.replace(hour=23))
    for day in ("2024-06-14", "2024-06-15", "None"):  # each date is as before or as after
        now = [r for r in content(spark, table) if r[0] == day]
        assert now == [r for r in REPAIRED if r[0] == day] or len(now) == {"2024-06-14": 6, "2024-06-15": 1, "None": 2}[day]
    monkeypatch.undo()
    repair.repair(spark, table, lines, runs, NOON.replace(hour=23))
    assert content(spark, table) == REPAIRED


@pytest.fixture
def scattered(spark):
    """Two dates in many small files, with repeated rows and NULLs."""
    rows = spark.range(6000).select(
        F.sha2((F.col("id") % 5000).cast("string"), 256).alias("id"), F.lit(None).cast("string").alias("symbol"), F.lit("n").alias("name"),
        F.lit(1.0).alias("price_usd"), F.lit(1.0).alias("market_cap"), F.lit(1.0).alias("volume_24h"),
        (F.col("id") % 7).alias("api_timestamp"), F.lit(NOON).alias("ingestion_time"), F.lit(DAY).alias("ingestion_date"))
    table = loading.new_price_table(spark, rows.limit(50).withColumn("ingestion_date", F.lit(OTHER)))
    rows.repartition(30).write.insertInto(table)
    return table


def day_rows(spark, table, day=DAY):
    return spark.table(table).where(F.col("ingestion_date") == F.lit(day))


@pytest.mark.parametrize("file_bytes", [512 << 20, 80_000, 150_000])
def test_a_compact_partition_has_the_same_rows_in_few_files(spark, scattered, file_bytes):
    before, others = day_rows(spark, scattered).collect(), set(day_rows(spark, scattered, OTHER).inputFiles())
    sizes = tables.compact_partition(spark, scattered, DAY, file_bytes)
    assert sorted(sizes) == sorted(tables.file_sizes(day_rows(spark, scattered)))
    assert len(sizes) < 30 and tables.is_compact(sizes, file_bytes)
    assert sorted(map(str, day_rows(spark, scattered).collect())) == sorted(map(str, before))
    assert set(day_rows(spark, scattered, OTHER).inputFiles()) == others
    files = set(day_rows(spark, scattered).inputFiles())
    tables.compact_partition(spark, scattered, DAY, file_bytes)
    assert set(day_rows(spark, scattered).inputFiles()) == files


def test_a_failed_compaction_and_an_empty_day_change_nothing(spark, scattered, monkeypatch):
    files = set(spark.table(scattered).inputFiles())
    assert tables.compact_partition(spark, scattered, datetime.date(2020, 1, 1)) == []

    def fail(*args):
        raise InterruptedError

    monkeypatch.setattr(tables, "point_partition", fail)
    with pytest.raises(InterruptedError):
        tables.compact_partition(spark, scattered, DAY)
    assert set(spark.table(scattered).inputFiles()) == files


def submitted(*arguments, cwd):
    """The job in a process of its own."""
    code = "import sys; from quotelake import submit_load; sys.exit(submit_load.main(sys.argv[1:]))"
    env = os.environ | {"PYTHONPATH": os.path.dirname(REPO), "SPARK_LOCAL_IP": "127.0.0.1",
                        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.run([sys.executable, "-c", code, *arguments], cwd=cwd, env=env, capture_output=True, text=True, timeout=200)


@pytest.mark.parametrize("arguments", [[], ["path"], ["path", "2024-06-14", "more"]])
def test_wrong_arguments_print_the_usage_and_write_nothing(tmp_path, arguments):
    result = submitted(*arguments, cwd=tmp_path)
    assert result.returncode == 1 and "usage" in result.stderr
    assert os.listdir(tmp_path) == []


def test_a_submitted_load_reports_its_rows(tmp_path):
    raw = tmp_path / "raw.json"
    raw.write_text(line(1, "a", "b") + "\n" + line(1, "c") + "\n")
    result = submitted(str(raw), "2024-6-14", cwd=tmp_path)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "3 rows written" in result.stdout and "2024-06-14" in result.stdout


def test_every_landed_run_is_reported(spark, folder):
    _, rows = duck(folder, f"""
        SELECT r.run_id, r.raw_path, min(l.ingestion_date), count(l.run_id) FROM fetch_runs r
        LEFT JOIN ({LOAD_LANDED_RUNS_SQL}) l ON l.run_id = r.run_id WHERE r.raw_path IS NOT NULL GROUP BY ALL""")
    got = {r["run_id"]: r for r in submit_load.load_each_run(spark, folder).collect()}
    assert {(r["run_id"], r["raw_path"], r["rows_written"]) for r in got.values()} == {(a, b, n) for a, b, _, n in rows}
    assert all(got[a]["ingestion_date"] == day for a, _, day, n in rows if n)

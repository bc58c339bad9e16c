"""Raw-zone reports and the load on hand-made lines covering every documented defect.

All lines are made up for the test: truncated JSON, non-object JSON, missing, null and
empty data, null elements, fractional, quoted and null timestamps, extra keys, measures
as text, integers, exponents and objects, and names with escapes and odd spacing.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from quotelake.plans import raw_reports as R

REC_A = '{"id":"alpha","symbol":"ALP ","name":"Al\\u00e9 \\"one\\"\\t","current_price":"7.5","market_cap":9007199254740993,"total_volume":1}'
REC_B = '{"id":"beta","symbol":"bet","name":"Be\\u0301ta","current_price":"n/a","market_cap":1.2e-09,"roi":{"x":1}}'
REC_C = '{"id":"gamma","symbol":"gam","name":"G","current_price":true,"market_cap":{"v":1},"total_volume":[1]}'

LINES = [
    ("root/dt=2024-06-14/part-a.json", 1, "2024-06-14", '{"data":[' + REC_A + ',null,' + REC_B + '],"timestamp":1718000000123.7}'),
    ("root/dt=2024-06-14/part-a.json", 2, "2024-06-14", '{"data":[' + REC_C + '],"timestamp":"1718000000999","extra":{"k":1}}'),
    ("root/dt=2024-06-14/part-b.json", 1, "2024-06-14", '{"data":[' + REC_A + '],"timestamp":null}'),
    ("root/dt=2024-06-14/part-c.json", 1, "2024-06-14", '{"data":[' + REC_A),
    ("root/dt=2024-6-15/part-d.json", 1, "2024-6-15", '{"data":[],"timestamp":-12.7}'),
    ("root/dt=2024-6-15/part-d.json", 2, "2024-6-15", '{"data":null,"timestamp":5}'),
    ("root/dt=2024-02-30/part-e.json", 1, "2024-02-30", '{"timestamp":"abc"}'),
    ("root/dt=2024-02-30/part-e.json", 2, "2024-02-30", '[1,2,3]'),
    ("root/dt=2024-02-30/part-e.json", 3, "2024-02-30", '{"data":{"not":"array"},"timestamp":1.5e3}'),
]


@pytest.fixture(scope="module")
def odd_lines_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-lines")
    cols = list(zip(*LINES))
    table = pa.table({"path": pa.array(cols[0], pa.string()), "line_no": pa.array(cols[1], pa.int32()),
                      "dt": pa.array(cols[2], pa.string()), "value": pa.array(cols[3], pa.string())})
    pq.write_table(table, os.path.join(folder, "raw_envelopes.parquet"))
    prices = pa.table({"ingestion_date": pa.array([None], pa.date32())})
    pq.write_table(prices, os.path.join(folder, "price_snapshots.parquet"))
    return str(folder)


CASES = [
    (R.raw_scan, R.RAW_SCAN_SQL),
    (R.explode_records, R.EXPLODE_RECORDS_SQL),
    (R.project_fields, R.PROJECT_FIELDS_SQL),
    (R.cast_api_timestamp, R.CAST_API_TIMESTAMP_SQL),
    (R.stamp_ingestion_date, R.STAMP_INGESTION_DATE_SQL),
    (R.quarantine_corrupt_envelopes, R.QUARANTINE_CORRUPT_ENVELOPES_SQL),
    (R.raw_zone_inventory, R.RAW_ZONE_INVENTORY_SQL),
    (R.latest_raw_per_day, R.LATEST_RAW_PER_DAY_SQL),
    (R.written_count, R.WRITTEN_COUNT_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_lines(spark, odd_lines_folder, report, sql):
    assert_same_rows(report(spark, odd_lines_folder), odd_lines_folder, sql)


def test_timestamps_truncate_and_read_quoted_numbers(spark, odd_lines_folder):
    got = {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["api_timestamp"]
           for r in R.cast_api_timestamp(spark, odd_lines_folder).collect()}
    assert got[("part-a.json", 1)] == 1718000000123
    assert got[("part-a.json", 2)] == 1718000000999
    assert got[("part-b.json", 1)] is None
    assert got[("part-d.json", 1)] == -12
    assert got[("part-e.json", 1)] is None
    assert got[("part-e.json", 3)] == 1500
    assert ("part-c.json", 1) not in got and ("part-e.json", 2) not in got


def test_measures_read_leniently(spark, odd_lines_folder):
    rows = R.project_fields(spark, odd_lines_folder).collect()
    by = {(r["path"].rsplit("/", 1)[1], r["line_no"], r["pos"]): r for r in rows}
    a = by[("part-a.json", 1, 0)]
    assert (a["price_usd"], a["market_cap"], a["volume_24h"]) == (7.5, 9007199254740992.0, 1.0)
    assert a["name"] == 'Alé "one"\t' and a["symbol"] == "ALP "
    assert all(by[("part-a.json", 1, 1)][c] is None for c in ["id", "symbol", "name", "price_usd"])
    b = by[("part-a.json", 1, 2)]
    assert b["price_usd"] is None and b["market_cap"] == 1.2e-09 and b["volume_24h"] is None
    c = by[("part-a.json", 2, 0)]
    assert (c["price_usd"], c["market_cap"], c["volume_24h"]) == (None, None, None)


def test_quarantine_reasons(spark, odd_lines_folder):
    got = {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["reason"]
           for r in R.quarantine_corrupt_envelopes(spark, odd_lines_folder).collect()}
    assert got == {
        ("part-c.json", 1): "unparseable",
        ("part-d.json", 1): "empty_data",
        ("part-d.json", 2): "no_data",
        ("part-e.json", 1): "no_data",
        ("part-e.json", 2): "not_object",
        ("part-e.json", 3): "no_data",
    }


def test_unparseable_measures_lists_text_booleans_and_objects(spark, odd_lines_folder):
    got = sorted((r["id"], r["field"], r["raw_value"]) for r in R.unparseable_measures(spark, odd_lines_folder).collect())
    assert [(i, f) for i, f, _ in got] == [
        ("beta", "current_price"), ("gamma", "current_price"), ("gamma", "market_cap"), ("gamma", "total_volume")]
    assert got[0][2] == "n/a"

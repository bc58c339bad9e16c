"""Page reports against independent DuckDB SQL, on all folders (pages are small)."""

import json
import os

import pytest

from compare import assert_same_rows, duck
from quotelake.plans import page_reports as P
from quotelake.plans import raw_reports as R

CASES = [
    (P.page_cutoff, P.PAGE_CUTOFF_SQL),
    (P.quarantine_bad_pages, P.QUARANTINE_BAD_PAGES_SQL),
    (P.run_fetch_summary, P.RUN_FETCH_SUMMARY_SQL),
    (P.page_fault_summary, P.PAGE_FAULT_SUMMARY_SQL),
    (P.decode_page_json, P.DECODE_PAGE_JSON_SQL),
    (P.concat_pages, P.CONCAT_PAGES_SQL),
    (P.cast_measures, P.CAST_MEASURES_SQL),
    (P.build_envelope, P.BUILD_ENVELOPE_SQL),
    (R.record_field_inventory, R.RECORD_FIELD_INVENTORY_SQL),
]


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def page_folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, page_folder, report, sql):
    assert_same_rows(report(spark, page_folder), page_folder, sql)


def test_encoded_envelopes_hold_the_kept_records_unchanged(spark, page_folder):
    """Parsing each envelope line gives exactly the kept records of its run, in order,
    equal as JSON values to the elements of the page bodies."""
    got = {(r["run_id"], r["envelope_no"]): r for r in P.encode_envelope_json(spark, page_folder).collect()}
    _, kept = duck(page_folder, P.CONCAT_PAGES_SQL.replace(
        "SELECT run_id, dt, page, CAST(pos AS INTEGER) AS pos, seq, json_extract_string(record, '$.id') AS id",
        "SELECT run_id, page, seq, CAST(record AS VARCHAR)"))
    want: dict = {}
    for run_id, page, seq, record in sorted(kept, key=lambda x: (x[0], x[2])):
        want.setdefault((run_id, (page - 1) // 4 + 1), []).append(json.loads(record))
    for key, row in got.items():
        doc = json.loads(row["value"])
        assert set(doc) == {"data", "timestamp"} and "\n" not in row["value"]
        assert doc["timestamp"] == row["timestamp"]
        assert doc["data"] == want.get(key, [])
        assert row["record_count"] == len(doc["data"])


def test_many_copies_of_one_page_change_nothing(spark, tmp_path):
    """One page row repeated thousands of times (a hot group of copies) gives the same
    cut, summaries and envelopes as the table without the extra copies."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(os.path.join(folder, "api_pages.parquet"))
    hot = pages.orderBy("run_id", "page").limit(1)
    copied = pages.unionByName(hot.crossJoin(spark.range(5000)).drop("id"))
    copied.write.parquet(str(tmp_path / "api_pages.parquet"))
    hot_folder = str(tmp_path)
    assert spark.read.parquet(os.path.join(hot_folder, "api_pages.parquet")).count() == pages.count() + 5000
    for report in (P.page_cutoff, P.run_fetch_summary, P.build_envelope, P.concat_pages):
        want = sorted(tuple(r) for r in report(spark, folder).collect())
        got = sorted(tuple(r) for r in report(spark, hot_folder).collect())
        assert got == want, report.__name__

"""Raw-zone reports against independent DuckDB SQL, on a scale folder and the odd folder."""

import os

import pytest

from compare import assert_same_rows
from quotelake.plans import raw_reports as R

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
    (R.reconcile_raw_and_table, R.RECONCILE_RAW_AND_TABLE_SQL),
]


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def raw_folder(request) -> str:
    # The raw zone is small at every scale, so the largest folder is cheap to check too.
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, raw_folder, report, sql):
    assert_same_rows(report(spark, raw_folder), raw_folder, sql)

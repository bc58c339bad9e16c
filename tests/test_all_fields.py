"""Wide tables with inferred types, against a walk over the parsed lines in plain Python."""

import json
import os

import pytest

from quotelake.operators import all_fields
from quotelake.plans import jobs
from quotelake.sources.folder import read_table
from quotelake.sources.workspace import scratch_path


def plain_fields(lines):
    """{field: (type, filled rows)} of lines without names that differ only in case."""
    kinds, filled = {}, {}

    def walk(value, path):
        for name, v in value.items():
            at = (*path, name)
            kind = ("STRUCT" if isinstance(v, dict) else "ARRAY" if isinstance(v, list) else "BOOLEAN" if isinstance(v, bool)
                    else "BIGINT" if isinstance(v, int) and -2 ** 63 <= v < 2 ** 63
                    else "DOUBLE" if isinstance(v, (int, float)) else "STRING")
            kinds.setdefault(at, set()).update({kind} if v is not None else ())
            filled[at] = filled.get(at, 0) + (v is not None)
            if isinstance(v, dict):
                walk(v, at)

    for line in lines:
        try:
            doc = json.loads(line or "")
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for element in doc["data"]:
                if element is None or isinstance(element, dict):
                    walk(doc | {"data": element}, ())
    kind = lambda k: "DOUBLE" if k == {"BIGINT", "DOUBLE"} else min(k) if len(k) == 1 else "STRING"
    types = {at: kind(k) for at, k in kinds.items()}
    return {".".join(n.replace(".", "\\.") for n in at): (t, filled[at]) for at, t in types.items()
            if all(types[at[:i]] == "STRUCT" for i in range(1, len(at)))}


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_every_field_is_loaded(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    lines = [r["value"] for r in read_table(spark, folder, "raw_envelopes").select("value").collect()]
    got = {r["field"]: (r["column_type"], r["filled_rows"]) for r in jobs.load_all_fields(spark, folder).collect()}
    assert got == plain_fields(lines) and "data.id" in got


#: Lines made up for the test.
LINES = [
    '{"data":[{"id":"a","n":1,"x":1,"big":9223372036854775808,"roi":{"times":2,"d.e":[1]},"e":{}},null,5,[1]],"timestamp":1}',
    '{"data":[{"id":"b","n":1.0,"x":"one","roi":null,"mixed":{"k":1},"`q`":true}],"timestamp":2,"extra":{"v":1}}',
    '{"data":[{"id":"c","mixed":[1],"none":null}],"timestamp":3}', '{"data":[', "[1]", '{"data":7}', None, "",
]


def test_types_follow_from_all_values(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    path = scratch_path(spark, "wide")
    fields = jobs.load_wide_table(spark, lines, path)
    table = spark.read.parquet(path)
    got = {r["field"]: (r["column_type"], r["filled_rows"]) for r in all_fields.describe_fields(table, fields).collect()}
    assert got == plain_fields(LINES)
    assert got["data.roi.d\\.e"] == ("ARRAY", 1) and got["data.mixed"] == ("STRING", 2) and got["data.n"] == ("DOUBLE", 2)
    assert table.count() == 4
    assert table.where("data.id = 'b'").select("data.x", "data.mixed", "extra.v").first() == ("one", '{"k":1}', 1)


def test_names_that_differ_in_case_are_one_column(spark):
    lines = spark.createDataFrame([('{"data":[{"Id":null,"id":"a","ID":"z"},{"id":"b"}],"TIMESTAMP":1}',),
                                   ('{"data":[{"id":"c","Roi":{"X":1}},{"roi":{"x":2.5}}],"timestamp":2}',)], "value string")
    path = scratch_path(spark, "wide")
    fields = jobs.load_wide_table(spark, lines, path)
    table = spark.read.parquet(path)
    assert sorted((r[0], r[1], r[2]) for r in all_fields.describe_fields(table, fields).collect()) == [
        ("TIMESTAMP", "BIGINT", 4), ("data", "STRUCT", 4), ("data.ID", "STRING", 3), ("data.Roi", "STRUCT", 2),
        ("data.Roi.X", "DOUBLE", 2)]
    assert {r[0] for r in table.select("data.ID").collect()} == {"z", "b", "c", None}


def test_no_records_give_no_table(spark):
    lines = spark.createDataFrame([(None,), ("{}",), ('{"data":[]}',)], "value string")
    assert jobs.load_wide_table(spark, lines, scratch_path(spark, "wide")) == []


def test_records_do_not_carry_their_whole_line(spark, plan_of):
    """What stays of a line is chosen before its records become rows, so work grows with its length only."""
    plan = plan_of(all_fields.wide_records(spark.createDataFrame([(LINES[0],)], "value string")))
    assert 0 < plan.index("Generate explode(") < plan.index("map_filter(")

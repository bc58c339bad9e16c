"""Reading the quote service as a data source, and raw lines with an inferred schema. Responses
and lines are made up for the tests."""

import json

from quotelake.schemas import PAGE_SCHEMA
from quotelake.sources import quote_service, raw_zone


def saved_responses(folder):
    """Run 1 has three good pages, and run 2 an empty second one."""
    for run, pages in ((1, [["a", "b"], ["c"], ["d"]]), (2, [["e"], [], ["f"]])):
        for page, ids in enumerate(pages, 1):
            (folder / f"{run}-{page}.json").write_text(json.dumps([{"id": i} for i in ids]))
    return f"file://{folder}/{{run_id}}-{{page}}.json"


def test_the_data_source_returns_the_rows_of_the_reader(spark, tmp_path):
    url = saved_responses(tmp_path)
    spark.dataSource.register(quote_service.QuotePages)
    read = (spark.read.format("quote_pages").option("url", url).option("runs", "1:2024-06-14, 2:2024-06-15")
            .option("pause_s", "0").load())
    runs = spark.createDataFrame([(1, "2024-06-14"), (2, "2024-06-15")], "run_id long, dt string").selectExpr("run_id", "date(dt) dt")
    want = quote_service.read_quote_pages(runs, url, pause_s=0.0)
    rows = lambda df: sorted((r["run_id"], str(r["dt"]), r["page"], r["status"], r["body"], r["error"]) for r in df.collect())
    assert read.schema == PAGE_SCHEMA
    assert rows(read) == rows(want)
    assert [(r[0], r[2], r[3]) for r in rows(read)] == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (1, 4, None), (2, 1, 200), (2, 2, 200)]


def test_an_inferred_schema_has_fields_that_the_table_does_not_know(spark, tmp_path):
    day = tmp_path / "dt=2024-06-14"
    day.mkdir()
    (day / "a.json").write_text('{"data":[{"id":"a","roi":{"times":2.5}}],"timestamp":1,"source":"x"}\n')
    (day / "b.json").write_text('{"data":[{"id":"b","rank":7}],"timestamp":2}\n')
    found = raw_zone.read_envelopes(spark, str(tmp_path))
    records = found.selectExpr("source", "inline(data)").orderBy("id").collect()
    assert [(r["id"], r["rank"], r["roi"] and r["roi"]["times"], r["source"]) for r in records] == [
        ("a", None, 2.5, "x"), ("b", 7, None, None)]
    typed = raw_zone.read_envelopes(spark, str(tmp_path), "data array<struct<id:string>>, timestamp long")
    assert typed.columns == ["data", "timestamp", "dt"] and typed.count() == 2

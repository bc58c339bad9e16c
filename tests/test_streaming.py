"""Streams over made-up pages and raw lines."""

import datetime
import json

from quotelake.plans import loading
from quotelake.sources.workspace import scratch_path
from quotelake.streaming import raw_to_table

def test_small_raw_files_share_a_batch_up_to_its_size(spark):
    root, table = scratch_path(spark, "small-files"), loading.new_price_table(spark)
    line = json.dumps({"data": [{"id": "a", "current_price": 1}], "timestamp": 1})
    lines = spark.createDataFrame([(line, "2024-01-01")] * 40, "value string, dt string")
    lines.repartition(40).write.partitionBy("dt").text(root)
    stream = raw_to_table.read_raw_stream(spark, root, bytes_per_batch=20 * (len(line) + 1))
    raw_to_table.start_raw_to_table(stream, table, scratch_path(spark, "small-files-ckpt"), True).awaitTermination()
    loads = spark.table(table).groupBy("ingestion_time").count().collect()
    assert sum(r["count"] for r in loads) == 40 and len(loads) <= 3

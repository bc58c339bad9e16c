"""Loading raw envelopes into the price table.

The load of one day is one plan: read lines, explode records, project and cast, stamp,
append by name, with the row count taken by an observation during the write, so the
input is read once. Multi-day loads stamp each line with its own folder date and let
the partitioned write spread rows over day folders.
"""

from dataclasses import dataclass
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.envelopes import quote_rows
from quotelake.operators.snapshots import newest_first_key
from quotelake.functions.casts import day_from_text
from quotelake.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from quotelake.sources import table as tables
from quotelake.sources.workspace import scratch_path, unique_name


def now_utc() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def new_price_table(spark: SparkSession, seed: DataFrame | None = None, name: str = "price_snapshots") -> str:
    """Create a fresh namespace and price table in scratch space; optionally fill it with
    ``seed``'s rows. Returns the qualified table name."""
    namespace = unique_name("quotes")
    tables.ensure_namespace(spark, namespace, scratch_path(spark, namespace))
    table = f"{namespace}.{name}"
    tables.ensure_table(spark, table, scratch_path(spark, f"{namespace}-{name}"))
    if seed is not None:
        tables.append_rows(spark, seed.select(*PRICE_COLUMNS), table)
    return table


@dataclass
class LoadReport:
    rows: int
    ingestion_date: datetime.date | None
    ingestion_time: datetime.datetime


def ingest_snapshot(spark: SparkSession, lines: DataFrame, table: str, day: str,
                    at: datetime.datetime | None = None, namespace_location: str | None = None) -> LoadReport:
    """Load ``lines`` (one day folder) into ``table`` under the date text ``day``.

    Creates the namespace and the partitioned table when missing, appends by column
    name and returns the number of rows this load wrote, with the date.
    """
    at = at or now_utc()
    if "." in table:
        tables.ensure_namespace(spark, table.rsplit(".", 1)[0], namespace_location)
    tables.ensure_table(spark, table)
    rows = tables.append_rows(spark, quote_rows(lines, day, at), table)
    parsed = spark.range(1).select(day_from_text(F.lit(day)).alias("d")).first()["d"]
    return LoadReport(rows, parsed, at)


def backfill(spark: SparkSession, lines: DataFrame, table: str,
             at: datetime.datetime | None = None) -> DataFrame:
    """Load every line under its own folder date in one job; logs and returns the rows
    written per ingestion_date."""
    at = at or now_utc()
    tables.append_rows(spark, quote_rows(lines, F.col("dt"), at), table)
    return tables.report_written(spark, tables.rows_written_per_date(spark, table, at), table, "date", at)


def lines_of_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each run descriptor with a raw path joined to the lines of that file; a file named
    by two runs comes once per run."""
    named = runs.where(F.col("raw_path").isNotNull() & F.col("logical_date").isNotNull())
    return named.select("run_id", "raw_path", "logical_date").join(
        lines, named["raw_path"] == lines["path"], "inner").drop("raw_path")


def run_rows(runs: DataFrame, lines: DataFrame, at: datetime.datetime) -> DataFrame:
    """Rows of each run's landed file, filed under the run's date argument, with run_id."""
    return quote_rows(lines_of_runs(runs, lines), F.col("logical_date"), at, keep=["run_id"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to scratch space and read it back, cutting the lineage so later
    steps neither recompute nor re-read the inputs."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def append_run_rows(spark: SparkSession, rows: DataFrame, table: str, at: datetime.datetime) -> DataFrame:
    """Append price rows that carry a run_id and log how many each run wrote; returns them
    with run_id."""
    staged = stage(spark, rows, "run-rows")
    tables.append_rows(spark, staged.select(*PRICE_COLUMNS), table)
    counts = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
    tables.report_written(spark, counts, table, "run", at)
    return staged


def load_runs(spark: SparkSession, runs: DataFrame, lines: DataFrame, table: str,
              at: datetime.datetime | None = None) -> DataFrame:
    """Load each run's landed file into ``table``; returns the appended rows with run_id."""
    at = at or now_utc()
    return append_run_rows(spark, run_rows(runs, lines, at), table, at)


def replace_day(spark: SparkSession, lines: DataFrame, table: str, day: datetime.date,
                at: datetime.datetime | None = None) -> int:
    """Reload date ``day`` from every line whose folder reads as that date, replacing the
    partition; other partitions stay as they are."""
    at = at or now_utc()
    matching = lines.where(day_from_text(F.col("dt")) == F.lit(day))
    rows = quote_rows(matching, F.lit(day.isoformat()), at)
    return tables.replace_partition(spark, rows, table, day)


CURRENT_COLUMNS = ["id", "symbol", "name", "price_usd", "market_cap", "volume_24h", "api_timestamp", "updated_at"]


def upsert_current(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into a current-price table keyed by id.

    A row replaces an id's row only when newer (api_timestamp, then load instant, then
    price, market cap and volume), so the merge is a maximum: applying loads in any
    grouping gives the state of applying them one by one in time order, and applying
    a load twice changes nothing.
    """
    fresh = (loads.where(F.col("id").isNotNull() & F.col("price_usd").isNotNull()
                         & F.col("api_timestamp").isNotNull())
             .select(*CURRENT_COLUMNS[:-1], F.col("ingestion_time").alias("updated_at")))
    both = fresh if current is None else fresh.unionByName(current.select(*CURRENT_COLUMNS))
    key = F.struct("api_timestamp", F.col("updated_at").alias("ingestion_time"), "price_usd", "market_cap", "volume_24h")
    best = both.groupBy("id").agg(F.max_by(F.struct(*CURRENT_COLUMNS), key).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS])


class CurrentPrices:
    """A current-price table kept as versions in one folder; each merge writes a new version
    and points the catalog table at it, so readers never see a half merge. The catalog alone
    knows the current version, so the table can be opened again later."""

    def __init__(self, spark: SparkSession, table: str, root: str):
        self.spark, self.table, self.root = spark, table, root

    def read(self) -> DataFrame | None:
        return self.spark.table(self.table) if self.spark.catalog.tableExists(self.table) else None

    def merge(self, loads: DataFrame) -> None:
        current = self.read()
        path = f"{self.root}/{unique_name('version')}"
        upsert_current(current, loads).write.parquet(path)
        if current is None:
            self.spark.sql(f"CREATE TABLE {self.table} USING parquet LOCATION '{path}'")
        else:
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.table)


__all__ = [
    "CurrentPrices", "LoadReport", "PendingLoads", "append_run_rows", "backfill", "ingest_snapshot", "load_runs", "new_price_table",
    "replace_day", "run_rows", "upsert_current", "newest_first_key",
]


class PendingLoads:
    """Loads landed runs whose load has not completed, exactly once across restarts.

    Every start of the job takes the runs that are pending and in no earlier start, and
    reads their lines in one scan. Under ``state_root`` it writes:

    1. ``runs/start=<s>``: the run ids it takes;
    2. ``rows/start=<s>/chunk=<c>``: their rows with run_id, in ``chunks`` parts by a hash
       of run_id, each part stamped with an instant of its own;
    3. a row in ``starts``, from which on the start counts;
    4. ``load_states``: after the append of each part, its runs as COMPLETED;
    5. a row in ``completed`` for the part.

    A restart goes on with the parts that aren't in ``completed``. Such a part may have been
    appended in full, in part or not at all, so only the rows that the table lacks are
    added. A stop at any point therefore neither skips nor repeats a run, runs that land
    between two starts are taken by the later one, and ``chunks`` may differ between starts.
    """

    def __init__(self, spark: SparkSession, table: str, state_root: str, chunks: int = 4):
        self.spark, self.table, self.root, self.chunks = spark, table, state_root.rstrip("/"), chunks

    def _records(self, kind: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{kind}")

    def _record(self, kind: str, schema: str, *values) -> None:
        """Add one row, which is one file, so it is there as a whole or not at all."""
        (self.spark.createDataFrame([values], schema).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/{kind}"))

    def _starts(self) -> list:
        """(start, at, chunks) of every start that took runs, oldest first."""
        return self._records("starts", "start STRING, at TIMESTAMP, chunks INT").orderBy("at").collect()

    def _staged(self, kind: str, schema: str, starts: list) -> DataFrame:
        if not starts:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}")
                .parquet(*[f"{self.root}/{kind}/start={s['start']}" for s in starts]).drop("start"))

    def _rows(self, starts: list) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRICE_SCHEMA.fields)
        return self._staged("rows", f"run_id BIGINT, {columns}, chunk INT", starts)

    def pending(self, runs: DataFrame) -> DataFrame:
        """Runs with a raw path and a load state other than COMPLETED that no start took."""
        taken = self._staged("runs", "run_id BIGINT", self._starts())
        todo = runs.where(F.col("raw_path").isNotNull()
                          & ~F.coalesce(F.col("load_state") == "COMPLETED", F.lit(False)))
        return todo.join(taken, "run_id", "left_anti")

    def with_load_states(self, runs: DataFrame) -> DataFrame:
        """``runs`` with load_state COMPLETED for all that this job has loaded."""
        loaded = self._records("load_states", "run_id BIGINT, load_state STRING").distinct()
        state = F.coalesce(loaded["load_state"], runs["load_state"]).alias("load_state")
        return runs.join(loaded, "run_id", "left").select(*[state if c == "load_state" else runs[c] for c in runs.columns])

    def _complete(self, start, chunk: int) -> None:
        """Record the runs of a part, then the part itself. A stop in between repeats the first
        step, so a run can be recorded twice."""
        mine = F.pmod(F.xxhash64("run_id"), F.lit(start["chunks"])) == chunk
        (self._staged("runs", "run_id BIGINT", [start]).where(mine).withColumn("load_state", F.lit("COMPLETED"))
         .write.mode("append").parquet(f"{self.root}/load_states"))
        self._record("completed", "start STRING, chunk INT", start["start"], chunk)

    def _take(self, runs: DataFrame, lines: DataFrame) -> None:
        start, at = unique_name("start"), now_utc()
        path = f"{self.root}/runs/start={start}"
        self.pending(runs).select("run_id", "raw_path", "logical_date").write.parquet(path)
        mine = self.spark.read.parquet(path)
        if mine.isEmpty():
            return
        chunk = F.pmod(F.xxhash64("run_id"), F.lit(self.chunks)).cast("int")
        (run_rows(mine, lines, at).withColumn("chunk", chunk)
         .withColumn("ingestion_time", F.timestamp_add("MICROSECOND", F.col("chunk"), F.col("ingestion_time")))
         .hint("rebalance", "chunk").write.partitionBy("chunk").parquet(f"{self.root}/rows/start={start}"))
        self._record("starts", "start STRING, at TIMESTAMP, chunks INT", start, at, self.chunks)

    def run(self, runs: DataFrame, lines: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Load every pending run; returns all rows this job appended, with run_id.
        ``stop_after`` stops the job after that many appends (for restart drills)."""
        earlier = {s["start"] for s in self._starts()}
        self._take(runs, lines)
        completed = {tuple(r) for r in self._records("completed", "start STRING, chunk INT").collect()}
        starts = self._starts()
        open_parts = [(s, c) for s in starts for c in range(s["chunks"]) if (s["start"], c) not in completed]
        for appended, (start, chunk) in enumerate(open_parts):
            if stop_after is not None and appended >= stop_after:
                raise InterruptedError(f"stopped after {appended} appends")
            rows = self._rows([start]).where(F.col("chunk") == chunk).select(*PRICE_COLUMNS)
            if start["start"] in earlier:
                at = start["at"] + datetime.timedelta(microseconds=chunk)
                tables.append_missing(self.spark, rows, self.table, at)
            else:
                tables.append_rows(self.spark, rows, self.table)
            self._complete(start, chunk)
        return self._rows(starts).select("run_id", *PRICE_COLUMNS)

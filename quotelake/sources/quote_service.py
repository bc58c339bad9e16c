"""Reading a paginated quote service: one page row per requested page.

The service is addressed by a URL template with the placeholders ``{page}``,
``{per_page}``, ``{vs_currency}``, ``{dt}`` and ``{run_id}``, for example
``https://quotes.example/coins/markets?vs_currency={vs_currency}&per_page={per_page}&page={page}``.
Any scheme ``urllib`` opens works, so ``file://`` templates read a folder of saved
responses without a network.

Requests are a DataFrame (one row per run and page), so fetching is spread over
executors with ``mapInPandas``. Each task fetches its runs' pages in page order and,
like the sequential fetcher, stops requesting a run's pages after its first bad one.
A failed request becomes a row with a NULL status and the error text, never a task
failure. The rate limit is a pause after every good page, per task; ``partitions``
bounds how many tasks call the service at once.
"""

import datetime
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quotelake.schemas import PAGE_SCHEMA

# Executors need not have this package installed: the fetch function travels with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_PAGES = 4
DEFAULT_PER_PAGE = 250
DEFAULT_TIMEOUT_S = 30.0
DEFAULT_PAUSE_S = 1.5


def page_requests(runs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Pages 1 to ``max_pages`` of every run: ``run_id, dt, vs_currency, per_page, page``.
    Runs without a currency or page size ask for ``usd`` and 250."""
    cols = set(runs.columns)
    currency = F.col("vs_currency") if "vs_currency" in cols else F.lit(None).cast("string")
    per_page = F.col("per_page") if "per_page" in cols else F.lit(None).cast("int")
    return runs.select(
        "run_id", "dt",
        F.coalesce(currency, F.lit("usd")).alias("vs_currency"),
        F.coalesce(per_page, F.lit(DEFAULT_PER_PAGE)).cast("int").alias("per_page"),
        F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"),
    )


def _get(url: str, timeout_s: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp is not None else None
        return exc.code, body, f"HTTP {exc.code}: {exc.reason}"
    except Exception as exc:  # timeouts, refused connections, missing files
        return None, None, f"{type(exc).__name__}: {exc}"


def _good(status: int | None, body: str | None) -> bool:
    if status is None or status >= 400 or body is None:
        return False
    try:
        value = json.loads(body)
    except ValueError:
        return False
    return isinstance(value, list) and len(value) > 0


def _page_row(url_template: str, request: dict, timeout_s: float) -> tuple:
    """One row of ``PAGE_SCHEMA``: the answer to one request."""
    status, body, error = _get(url_template.format(**request), timeout_s)
    return request["run_id"], request["dt"], request["page"], status, body, time.time_ns() // 1_000_000, error


def _fetcher(url_template: str, timeout_s: float, pause_s: float, stop_on_bad: bool):
    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[f.name for f in PAGE_SCHEMA.fields]).astype({"status": "Int32"})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, out, stopped = None, [], False
        for req in batches:
            for request in req.to_dict("records"):
                if request["run_id"] != run:
                    if out:  # a task holds the responses of one run at a time
                        yield frame(out)
                    run, out, stopped = request["run_id"], [], False
                if stopped:
                    continue
                out.append(_page_row(url_template, request, timeout_s))
                if _good(out[-1][3], out[-1][4]):
                    time.sleep(pause_s)
                else:
                    stopped = stop_on_bad
        if out:
            yield frame(out)
    return fetch


def fetch_pages(requests: DataFrame, url_template: str, timeout_s: float = DEFAULT_TIMEOUT_S,
                pause_s: float = DEFAULT_PAUSE_S, stop_on_bad: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Fetch every requested page: ``run_id, dt, page, status, body, fetched_ms, error``.

    A run's pages go to one task and are fetched in page order; pages after the run's
    first bad page are not requested when ``stop_on_bad`` is set.
    """
    spread = requests.repartition(partitions, "run_id") if partitions else requests.repartition("run_id")
    ordered = spread.sortWithinPartitions("run_id", "page")
    return ordered.mapInPandas(_fetcher(url_template, timeout_s, pause_s, stop_on_bad), PAGE_SCHEMA)


def read_quote_pages(runs: DataFrame, url_template: str, max_pages: int = DEFAULT_MAX_PAGES,
                     **options) -> DataFrame:
    """Page rows for ``runs`` (``run_id, dt`` and optionally ``vs_currency, per_page``)."""
    return fetch_pages(page_requests(runs, max_pages), url_template, **options)


class QuotePages(DataSource):
    """The service as a source to read from, once registered with
    ``spark.dataSource.register(QuotePages)``:

        spark.read.format("quote_pages").option("url", template).option("runs", "7:2024-06-14").load()

    ``runs`` lists run ids and dates, separated by commas. Each run is a partition, which
    requests its pages in order up to the first bad one. The options ``vs_currency``, ``per_page``,
    ``max_pages``, ``timeout_s`` and ``pause_s`` have the defaults of ``read_quote_pages``."""

    @classmethod
    def name(cls) -> str:
        return "quote_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return QuotePagesReader(dict(self.options))


class QuotePagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        runs = [run.strip().split(":") for run in self.options["runs"].split(",") if run.strip()]
        return [InputPartition((int(run_id), datetime.date.fromisoformat(day))) for run_id, day in runs]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        option = lambda name, default: type(default)(self.options.get(name, default))
        run_id, day = partition.value
        for page in range(1, option("max_pages", DEFAULT_MAX_PAGES) + 1):
            row = _page_row(self.options["url"], {
                "run_id": run_id, "dt": day, "page": page, "per_page": option("per_page", DEFAULT_PER_PAGE),
                "vs_currency": option("vs_currency", "usd")}, option("timeout_s", DEFAULT_TIMEOUT_S))
            yield row
            if not _good(row[3], row[4]):
                break
            time.sleep(option("pause_s", DEFAULT_PAUSE_S))

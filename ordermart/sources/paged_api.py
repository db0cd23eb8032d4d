"""A distributed source of paged API responses.

Planning reads page 1 on the driver (``ceil(total_linhas /
linhas_por_pagina)`` pages). The remaining pages are split into ranges, one
input partition each, and fetched by executors. Each task stops at its first
response that is not a good page, and paces its calls so that the tasks that run
together keep the API's rate (``interval_s`` between calls overall). Rows are
``(page, status, body, fetched_at)``. Land them once (see ``land_responses``)
so later jobs never call the API again.

Transports: ``http`` (GET ``url?token=...&page=n``) and ``files`` (a folder
of ``page-<n>.json`` bodies, with an optional ``page-<n>.status`` holding the
status code). The files transport replays a landed run. The token is read on
the workers from the environment variable named by the ``token_env``
option, so it never appears in query plans, options or error text.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

RESPONSE_SCHEMA = StructType(
    [
        StructField("page", IntegerType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)


def fetch_page(options: dict, page: int) -> tuple[int, str]:
    transport = options.get("transport", "http")
    if transport == "files":
        root = options["path"]
        body_path = os.path.join(root, f"page-{page}.json")
        if not os.path.exists(body_path):
            return 404, ""
        status_path = os.path.join(root, f"page-{page}.status")
        status = int(open(status_path).read().strip()) if os.path.exists(status_path) else 200
        return status, open(body_path, encoding="utf-8").read()
    import urllib.error
    import urllib.parse
    import urllib.request

    token = os.environ.get(options.get("token_env", "ORDER_API_TOKEN"), "")
    query = urllib.parse.urlencode({"token": token, "page": page})
    try:
        with urllib.request.urlopen(f"{options['url']}?{query}", timeout=float(options.get("timeout_s", "30"))) as r:
            return r.status, r.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except OSError:
        # Connection errors carry the URL (and so the token); report the class only.
        return 599, "connection failed"


def _good(status: int, body: str) -> bool:
    if status != 200:
        return False
    try:
        data = json.loads(body)
    except ValueError:
        return False
    return isinstance(data, dict) and isinstance(data.get("dados"), list) and len(data["dados"]) > 0


def planned_pages(status: int, body: str) -> int:
    """Pages to read, from page 1's envelope: ceil(total / size), defaults 0 and 1."""
    if status != 200:
        return 0
    data = json.loads(body)
    total = data.get("total_linhas") or 0
    size = data.get("linhas_por_pagina")
    size = 1 if size is None else size
    if size == 0:
        raise ValueError("linhas_por_pagina is 0 on page 1")
    return max(1, math.ceil(total / size))


class _Range(InputPartition):
    def __init__(self, first: int, last: int, tasks: int):
        self.first, self.last, self.tasks = first, last, tasks


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        status, body = fetch_page(self.options, 1)
        self.options["__first"] = json.dumps([status, body])
        n = planned_pages(status, body) if _good(status, body) else 1
        per = int(self.options.get("pages_per_partition", "50"))
        ranges = [(a, min(n, a + per - 1)) for a in range(1, n + 1, per)]
        together = min(len(ranges), int(self.options.get("running_tasks", len(ranges))))
        return [_Range(a, b, together) for a, b in ranges]

    def read(self, partition: _Range):
        pause = float(self.options.get("interval_s", "1")) * partition.tasks
        for page in range(partition.first, partition.last + 1):
            if page == 1 and "__first" in self.options:
                status, body = json.loads(self.options["__first"])
            else:
                time.sleep(pause)
                status, body = fetch_page(self.options, page)
            yield (page, status, body, _dt.datetime.now())
            if not _good(status, body):
                return


class PagedApiDataSource(DataSource):
    """``spark.read.format("ordermart_paged_api")`` with options url/path, transport, interval_s."""

    @classmethod
    def name(cls) -> str:
        return "ordermart_paged_api"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def read_paged_api(spark: SparkSession, **options: str) -> DataFrame:
    """Responses of one paging run as a DataFrame.

    ``running_tasks`` is how many tasks run at once, by default one for each core of the session.
    """
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format(PagedApiDataSource.name()).option("running_tasks", str(spark.sparkContext.defaultParallelism))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def land_responses(responses: DataFrame, run_id: int, first_response_id: int) -> DataFrame:
    """Responses in the landed-page layout (response_id, run_id, page, status, fetched_at, body)."""
    from pyspark.sql import functions as F

    return responses.select(
        (F.lit(first_response_id).cast("bigint") + F.col("page") - 1).alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "page",
        "status",
        "fetched_at",
        "body",
    )

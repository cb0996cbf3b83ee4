"""Numbered pages of web services as a stream.

The stream's progress is the number of the last page read of each service, which
Spark keeps in the query's checkpoint.  A restarted query therefore asks for
later pages only.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import types as T

from storewright.sources.http import OK, RESPONSE_SCHEMA

NOT_FOUND = 404
#: Pages that one task fetches.
TASK_PAGES = 20


def _ask(url: str, method: str, timeout: float) -> tuple[dt.datetime, str] | None:
    """When the service answered and with what, or None if it has no such page; any other answer raises."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, method=method), timeout=timeout) as answer:
            status = getattr(answer, "status", None) or OK
            if status != OK:
                raise OSError(f"status {status} from {url}")
            time = answer.headers.get("Date") or answer.headers.get("Last-modified")
            at = parsedate_to_datetime(time) if time else dt.datetime.now(dt.timezone.utc)
            return at, answer.read().decode("utf-8") if method == "GET" else ""
    except urllib.error.URLError as e:
        if getattr(e, "code", None) == NOT_FOUND or isinstance(e.reason, FileNotFoundError):
            return None
        raise


@dataclass
class Pages(ds.InputPartition):
    """Pages ``first`` to ``last`` of one service."""

    service: str
    first: int
    last: int


class PageStreamReader(ds.DataSourceStreamReader):
    def __init__(self, services: list[str], timeout: float):
        self.services = services
        self.timeout = timeout
        self.seen = self.initialOffset()

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.services, 0)

    def _exists(self, service: str, page: int) -> bool:
        return _ask(service.replace("{page}", str(page)), "HEAD", self.timeout) is not None

    def _last_page(self, service: str, known: int) -> int:
        """The last page there is, found by doubling steps beyond ``known`` and halving the last one."""
        step = 1
        while self._exists(service, known + step):
            known, step = known + step, step * 2
        while step > 1:
            step //= 2
            if self._exists(service, known + step):
                known += step
        return known

    def latestOffset(self) -> dict:
        self.seen = {service: self._last_page(service, known) for service, known in self.seen.items()}
        return self.seen

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        return [
            Pages(service, first, min(first + TASK_PAGES - 1, last))
            for service, last in end.items()
            for first in range(start.get(service, 0) + 1, last + 1, TASK_PAGES)
        ]

    def read(self, partition: Pages) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            url = partition.service.replace("{page}", str(page))
            answer = _ask(url, "GET", self.timeout)
            if answer is None:
                raise OSError(f"{url} is gone")
            yield answer[0], url, OK, answer[1]


class PageStream(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "web_pages"

    def schema(self) -> T.StructType:
        return RESPONSE_SCHEMA

    def streamReader(self, schema: T.StructType) -> PageStreamReader:
        return PageStreamReader(json.loads(self.options["services"]), float(self.options.get("timeout", 60)))


def read_pages_stream(spark: SparkSession, services: list[str], timeout: float = 60.0) -> DataFrame:
    """The pages of ``services`` as they appear: ``fetched_at``, ``url``, ``status`` and ``body``.

    A service is a URL with ``{page}`` in place of the page number.  Its pages
    are numbered from 1 without gaps and don't change once they exist.  A page
    that can't be fetched stops the query, so that none is skipped; the next
    start asks for it again.  ``fetched_at`` is the time that the answer names.
    """
    spark.dataSource.register(PageStream)
    return spark.readStream.format("web_pages").options(services=json.dumps(services), timeout=str(timeout)).load()

"""Fetching pages of a web service on the executors.

Each URL becomes one row; the rows are spread over tasks and every task
fetches its URLs and returns one row per response (``fetched_at``, ``url``,
``status``, ``body``), the same shape as a recorded response log.  Pages that
didn't answer with 200 are tried once more, after all others of their task and
one wait of ``retry_delay`` seconds; the second answer is the one kept.  Nothing passes through the driver but the URL list.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

OK = 200
#: Status of a page for which no answer came.
NO_ANSWER = 0


def urllib_get(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """(status, body) of one GET; a ``file://`` URL that reads counts as 200.

    Without an answer (refused, timed out, cut off) the body says why.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or OK
            return int(status), r.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException) as e:
        return NO_ANSWER, f"{type(e).__name__}: {e}"


def fetch_pages(
    spark: SparkSession,
    urls: list[str],
    retry_delay: float = 300.0,
    get: Callable[[str], tuple[int, str]] = urllib_get,
    tasks: int | None = None,
) -> DataFrame:
    """One response row per URL, fetched in parallel on the executors.

    Every action on the result fetches again, so store it before using it more than once.
    """
    import pandas as pd

    def responses(urls: list[str]) -> pd.DataFrame:
        rows = [(url, *get(url), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for url in urls]
        return pd.DataFrame(rows, columns=["url", "status", "body", "fetched_at"])[["fetched_at", "url", "status", "body"]]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed: list[str] = []
        for b in batches:
            found = responses(b["url"].tolist())
            failed += found.loc[found["status"] != OK, "url"].tolist()
            yield found[found["status"] == OK]
        if failed:
            time.sleep(retry_delay)
            yield responses(failed)

    n = tasks or max(1, min(len(urls), spark.sparkContext.defaultParallelism))
    src = spark.createDataFrame([(u,) for u in urls], "url string").repartition(n)
    return src.mapInPandas(fetch, RESPONSE_SCHEMA)

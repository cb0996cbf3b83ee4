"""Landing file names as columns.

A landed extract file is named ``<table>_<ddMMyyyy>.json``; the date is the
batch date.  Review snapshots are named ``customer_reviews_<yyyyMMdd>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_date_of(file_col) -> Column:
    """Batch date encoded in a landing file name, NULL when it does not parse."""
    stamp = F.regexp_extract(_col(file_col), r"_([0-9]{8})\.json$", 1)
    return F.concat_ws("-", F.substring(stamp, 5, 4), F.substring(stamp, 3, 2), F.substring(stamp, 1, 2)).try_cast("date")


def base_name(path_col) -> Column:
    """Last path segment of a file path or URI."""
    return F.regexp_extract(_col(path_col), r"([^/]*)$", 1)


def archive_parts(file_col) -> dict[str, Column]:
    """Archive placement of a landed JSON file, read from its name.

    The last ``_`` token (without ``.json``) is sliced as ``ddMMyyyy`` by
    position, without validation.  Returns columns for table name, year,
    month, day and the archive path.
    """
    name = base_name(file_col)
    stem = F.regexp_replace(name, r"\.json$", "")
    token = F.substring_index(stem, "_", -1)
    table = F.regexp_extract(stem, r"^(.*)_[^_]*$", 1)
    day = F.substring(token, 1, 2)
    month = F.substring(token, 3, 2)
    year = F.substring(token, 5, 4)
    path = F.concat_ws("/", F.lit("archive"), table, year, month, day, name)
    return {"table_name": table, "year": year, "month": month, "day": day, "archive_path": path}

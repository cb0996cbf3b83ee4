"""Change times and batch dates are read strictly, and fast."""

from __future__ import annotations

from pyspark.sql import functions as F

from storewright.functions.files import batch_date_of
from storewright.functions.times import parse_instant

INSTANTS = {
    "2025-01-01T00:02:46.553Z": "2025-01-01 00:02:46.553",
    "2025-01-01T00:02:46+02": "2024-12-31 22:02:46",
    "2025-01-01T00:02:46+0230": "2024-12-31 21:32:46",
    "2025-01-01T00:02:46.123456789-00:30": "2025-01-01 00:32:46.123456",
    **dict.fromkeys([
        "2025-02-30T00:00:00Z", "2025-01-01T24:00:00Z", "2025-01-01T00:02:46", "2025-01-01 00:02:46Z", "2025-01-01T00:02:46+19",
        "2025-01-01T00:02:46Z\n", "2025-01-01", "1735689600", "", None,
    ]),
}
FILES = {"orders_29022024.json": "2024-02-29", **dict.fromkeys(["orders_31022025.json", "orders_1012025.json", "orders_01012025.txt", "", None])}


def test_times_are_read_strictly_without_a_format(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for texts, parse in ((INSTANTS, parse_instant), (FILES, batch_date_of)):
        read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse("t").alias("parsed"))
        assert {r.t: r.parsed for r in read.withColumn("parsed", F.col("parsed").cast("string")).collect()} == texts
        assert "gettimestamp" not in read._jdf.queryExecution().optimizedPlan().toString().lower()

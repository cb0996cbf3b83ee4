"""Changes in what a review service sends: fields that appear, vanish or change type.

Responses are read as ``VARIANT``, so fields that no schema declares are seen
too, with the type that they were written in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.functions.times import utc_date
from storewright.sources.reviews import OK


def _json_type(value: Column) -> Column:
    """How a variant was written in JSON; every type that isn't named here is a number."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    return reduce(lambda rest, name: F.when(kind == name, names[name]).otherwise(rest), names, F.lit("number"))


def payload_fields(responses: DataFrame) -> DataFrame:
    """How many review objects of each day have a field with a type; one row without a field for objects that have none."""
    body = responses.filter(F.col("status") == OK).select(utc_date("fetched_at").alias("snapshot_date"), F.try_parse_json("body").alias("body"))
    listed = F.coalesce(F.try_variant_get("body", "$", "array<variant>"), F.array("body"))
    objects = body.select("snapshot_date", F.explode(listed).alias("review")).filter(_json_type(F.col("review")) == "object")
    fields = objects.select("snapshot_date", F.explode_outer(F.try_variant_get("review", "$", "map<string, variant>")).alias("field", "value"))
    kind = F.when(F.col("field").isNotNull(), F.coalesce(_json_type(F.col("value")), F.lit("null")))
    return fields.groupBy("snapshot_date", "field", kind.alias("json_type")).agg(F.count(F.lit(1)).alias("objects"))


def payload_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """The fields of each feed and day, and how they differ from the feed's previous day with reviews.

    ``change`` is ``appeared`` for a field and type that the previous day lacks,
    and ``vanished``, in a row with no objects, for one that only the previous
    day has.  The first day has no changes.
    """
    found = reduce(DataFrame.unionByName, [payload_fields(df).select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()])
    # From here on there is one small row for each day, field and type.
    days = Window.partitionBy("feed").orderBy(F.unix_date("snapshot_date"))
    seen = Window.partitionBy("feed", "field", "json_type").orderBy("snapshot_date")
    found = found.withColumns({
        "previous_day": F.max("snapshot_date").over(days.rangeBetween(Window.unboundedPreceding, -1)),
        "next_day": F.min("snapshot_date").over(days.rangeBetween(1, Window.unboundedFollowing)),
    }).filter("field is not null")
    found = found.withColumns({"seen_before": F.lag("snapshot_date").over(seen), "seen_next": F.lead("snapshot_date").over(seen)})
    appeared = F.col("previous_day").isNotNull() & ~F.col("seen_before").eqNullSafe(F.col("previous_day"))
    vanished = F.col("next_day").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("next_day"))
    row = lambda day, objects, change: F.struct(day.alias("snapshot_date"), "field", "json_type", objects.alias("objects"), change.alias("change"))
    own = row(F.col("snapshot_date"), F.col("objects"), F.when(appeared, "appeared"))
    gone = row(F.col("next_day"), F.lit(0).cast("long"), F.lit("vanished"))
    return found.select("feed", F.inline(F.when(vanished, F.array(own, gone)).otherwise(F.array(own))))

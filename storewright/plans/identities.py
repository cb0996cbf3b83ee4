"""Find customer accounts that belong to the same person, through e-mail addresses they have shared.

Accounts with an address in common are one person, and so are those that a
chain of such pairs joins.  Every account starts as a person of its own.  In
each round, persons that share an address take the smallest id among them, and
accounts follow the person they point to, so long chains close in few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.session import new_work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _closer(links: DataFrame, persons: DataFrame) -> DataFrame:
    """One round: ``persons`` with smaller ids wherever accounts of two persons share an address."""
    known = links.join(persons, "customer_id")
    least = known.groupBy("email").agg(F.min("person_id").alias("near"))
    follows = known.join(least, "email").groupBy("person_id").agg(F.min("near").alias("near"))
    again = follows.select(F.col("person_id").alias("near"), F.col("near").alias("next"))
    return persons.join(follows, "person_id").join(again, "near").select("customer_id", F.col("next").alias("person_id"))


def same_person(customers: DataFrame) -> DataFrame:
    """The person of every ``customer_id``: the smallest id among their accounts, and how many they have.

    Addresses in any row of ``customers`` count, old ones too.  Case and outer
    white space don't matter; blank and NULL addresses join nothing, and rows
    without a ``customer_id`` are left out.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email")
    rows = customers.filter("customer_id is not null").select("customer_id", email).distinct()
    shared = rows.filter("email <> ''").groupBy("email").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = _written(rows.join(shared, "email", "left_semi"), "shared-emails")
    persons = _written(links.select("customer_id", F.col("customer_id").alias("person_id")).distinct(), "persons")
    total = F.sum(F.col("person_id").cast("decimal(38, 0)"))
    before, now = None, persons.agg(total).first()[0]
    while now != before:  # ids only ever get smaller
        persons = _written(_closer(links, persons), "persons")
        before, now = now, persons.agg(total).first()[0]
    everyone = rows.select("customer_id").distinct().join(persons, "customer_id", "left")
    everyone = everyone.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    return everyone.join(everyone.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "customer_id", "person_id", "accounts"
    )

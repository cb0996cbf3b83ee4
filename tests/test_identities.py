"""Customer accounts joined by the e-mail addresses they share."""

from __future__ import annotations

import random

from storewright.plans.identities import same_person

SCHEMA = "customer_id long, email string"


def test_chains_join_accounts_however_long(spark):
    ids = list(range(100, 160))
    random.Random(3).shuffle(ids)
    chain = [(c, f"m{i + step}@x.test") for i, c in enumerate(ids) for step in (0, 1)]
    rows = chain + [(1, " A@x.test\t"), (2, "a@X.test"), (2, "a@X.test"), (3, None), (4, " "), (5, " "), (None, "a@x.test"), (None, "m3@x.test"), (6, "own@x.test")]
    found = {r.customer_id: (r.person_id, r.accounts) for r in same_person(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {c: (100, 60) for c in ids} | {1: (1, 2), 2: (1, 2)} | {c: (c, 1) for c in (3, 4, 5, 6)}


def test_no_customers(spark):
    assert same_person(spark.createDataFrame([], SCHEMA)).collect() == []

"""Find credentials in texts and tell live ones from copied examples.

Candidates are found by pattern.  How many repositories and owners hold the
same value then decides: a value that many owners have was copied from a
manual or an example, one that a single owner has looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import free_name, stored

#: Kinds in order: pattern, the group that is the secret, the shortest secret, and whether it counts on its own.
#: An opaque value (long, with upper-case, lower-case letters and digits) counts only if it looks live.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, True),
    "hex": (r"[0-9a-f]{16,}", 0, 16, True),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]*[a-z])(?=[A-Za-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", 0, 20, False),
}
MASK = "[SECRET]"
#: Texts are rebuilt from blocks of this many characters, so that a place in a long text is found at once.
BLOCK_CHARS = 1024


def _counts(rank: Column) -> Column:
    """Whether matches of a kind count on their own."""
    return F.get(F.array(*[F.lit(rule[3]) for rule in KINDS.values()]), rank)


def _matches(text: Column, rank: int, pattern: str, group: int, shortest: int) -> Column:
    """Matches of one kind in order, each with the characters from the end of the one before to its own end."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(matches))
    found = F.transform(
        F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("size"), values.alias("value")),
        lambda m: F.struct(
            F.lit(rank).alias("rank"), (m["gap"] + m["size"]).alias("step"), m["size"].alias("size"), F.length(m["value"]).alias("value_size"),
            F.when(F.length(m["value"]) >= shortest, F.sha2(m["value"], 256)).alias("value"),
            # Placeholders such as xxxxxxxxxxxx have few different characters.
            (F.size(F.array_distinct(F.split(m["value"], ""))) >= 6).alias("varied"),
        ),
    )
    none = F.array().cast("array<struct<rank:int,step:int,size:int,value_size:int,value:string,varied:boolean>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def candidates(docs: DataFrame, repository: str = "source", owner: str = "source") -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` (``row``, ``doc_id``, ``n_matches``), and their candidates.

    Candidates have ``row``, ``doc_id``, ``repository``, ``owner``, ``rank`` (of
    the kind), ``start``, ``end``, ``value_start``, ``value`` and ``varied``.
    The secrets themselves are kept as SHA-256 hashes only.  ``row`` tells rows
    with equal ids apart.  Places are running sums over a text's matches, so a
    text may hold any number of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    matches = F.concat(*[_matches(text, i, *rule[:3]) for i, rule in enumerate(KINDS.values())])
    found = stored(docs.select(  # numbers rows once and for all
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), matches.alias("matches"),
    ), "secret-matches")
    so_far = Window.partitionBy("row", "rank").orderBy("number")
    spans = (
        found.select("row", "doc_id", "repository", "owner", F.posexplode("matches").alias("number", "match"))
        .select("row", "doc_id", "repository", "owner", "number", "match.*").repartition("row")
        .withColumn("end", F.sum("step").over(so_far)).filter("value is not null")
        .withColumns({"start": F.col("end") - F.col("size"), "value_start": F.col("end") - F.col("value_size")})
    )
    # A match that doesn't count on its own must not overlap one that does: none that starts before its end reaches into it.
    counts = _counts(F.col("rank"))
    before_end = Window.partitionBy("row").orderBy(F.when(counts, F.col("start")).otherwise(F.col("end") - 1))
    spans = spans.withColumn("reach", F.max(F.when(counts, F.col("end"))).over(before_end))
    spans = spans.filter(counts | F.col("reach").isNull() | (F.col("reach") <= F.col("start")))
    names = ("row", "doc_id", "repository", "owner", "rank", "start", "end", "value_start", "value", "varied")
    return found.select("row", "doc_id", F.size("matches").alias("n_matches")), stored(spans.select(*names), "secret-candidates")


def ownership(found: DataFrame) -> DataFrame:
    """How widely each candidate is spread: ``value``, ``n_found``, ``n_repositories``, ``n_owners``."""
    once = found.groupBy("value", "repository", "owner").agg(F.count("*").alias("n"))
    null_too = lambda c: F.countDistinct(F.coalesce(c, F.lit("\0")))
    return once.groupBy("value").agg(
        F.sum("n").alias("n_found"), null_too("repository").alias("n_repositories"), null_too("owner").alias("n_owners")
    )


def _judged(found: DataFrame, max_owners: int) -> DataFrame:
    """Candidates that count, with ``n_owners`` and ``live``."""
    spread = stored(ownership(found), "secret-ownership")
    live = (F.greatest("n_owners", "n_repositories") <= max_owners) & F.col("varied")
    return found.join(spread, "value").withColumn("live", live).filter(_counts(F.col("rank")) | F.col("live"))


def scan(docs: DataFrame, repository: str = "source", owner: str = "source", max_owners: int = 2) -> DataFrame:
    """One row for each of ``docs``: ``row``, ``doc_id``, ``spans``.

    ``spans`` are sorted by ``start`` and kind; each has ``start``, ``end``
    (code points, end exclusive), ``kind``, ``value_start``, ``n_owners`` and
    ``live``: at most ``max_owners`` owners and repositories have it, and it is
    no placeholder.  Opaque values are listed only if live.  Null texts are
    empty, and null owners are one owner.
    """
    rows, found = candidates(docs, repository, owner)
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("rank")).alias("kind")
    span = F.struct("start", "rank", "end", kind, "value_start", "n_owners", "live")
    listed = _judged(found, max_owners).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    without = rows.filter("n_matches = 0").select("row", "doc_id", none.alias("spans"))
    others = rows.filter("n_matches > 0").join(listed, "row", "left")
    return without.union(others.select("row", "doc_id", F.coalesce("spans", none)))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(docs: DataFrame, repository: str = "source", owner: str = "source", max_owners: int = 2) -> DataFrame:
    """``docs`` with every live secret replaced by ``[SECRET]``; all rows stay, and so do copied examples.

    Secrets are live by the rules of ``scan``.  Null texts stay null, and ids
    may be null or repeated.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text_key"))  # texts that share an id have their own secrets
    _, found = candidates(docs.withColumn("doc_id", document), repository, owner)
    # The text before each secret starts where the secrets before it end; secrets of two kinds may overlap.
    earlier = Window.partitionBy("row").orderBy("value_start", "end").rowsBetween(Window.unboundedPreceding, -1)
    live = _judged(found, max_owners).filter("live").withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    before = F.when(F.col("value_start") >= F.col("from"), F.struct("from", (F.col("value_start") - F.col("from")).alias("size")))
    kept = live.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(before)).alias("kept"), F.max("end").alias("rest"))
    kept = stored(kept.drop("row").dropDuplicates(["doc_id"]), "live-secrets")
    of, parts, rest = (free_name(docs.columns, c) for c in ("secret_doc", "kept_parts", "kept_rest"))
    joined = docs.join(kept.toDF(of, parts, rest), document.eqNullSafe(F.col(of)), "left")

    def without_secrets(blocks: Column) -> Column:
        def part(start: Column, size: Column) -> Column:
            first, skipped = F.floor(start / BLOCK_CHARS), start % BLOCK_CHARS
            held = F.slice(blocks, (first + 1).cast("int"), (F.floor((skipped + size) / BLOCK_CHARS) + 1).cast("int"))
            return F.substring(F.array_join(held, ""), (skipped + 1).cast("int"), size.cast("int"))

        last = part(F.col(rest), F.length("text") - F.col(rest))
        return F.array_join(F.concat(F.transform(parts, lambda p: part(p["from"], p["size"])), F.array(last)), MASK)

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    masked = F.get(F.transform(F.array(blocks), without_secrets), F.lit(0))  # cuts the text into blocks once
    return joined.withColumn("text", F.when(F.col(of).isNull() | F.col("text").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)

"""Keep the longest logged state of each conversation and render it for training.

Chat services log a conversation again after each turn, so most logged
conversations are prefixes of longer ones.  Each prefix of a conversation has
a hash that rolls on from turn to turn; a conversation whose whole hash is the
hash of a prefix of another one is dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import stored

#: Turn numbers handled together, so that a very long conversation is spread over many tasks.
BLOCK_TURNS = 256


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns without exact repeats: two hashes of each, and the block it belongs to.

    Turns without a number come first, by hash, in blocks of their own.
    """
    first = F.xxhash64(F.lit(1), "turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    second = F.xxhash64(F.lit(2), F.coalesce("text", F.lit("\0")), F.coalesce("role", F.lit("\0")), "turn")
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    )
    turns = turns.withColumns({"a": first, "b": second})
    unnumbered = F.shiftright("a", 52) - F.lit(1 << 60)
    return turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), unnumbered))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one: ``conv_id``, ``n_turns``, ``n_copies``.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``.  Turns are
    equal if number, role and text are, nulls included.  Of equal conversations the one with the smallest id
    stays and ``n_copies`` counts them.  Rows without ``conv_id`` belong to no
    conversation; exact repeats of a turn count once.
    """
    turns = _turns(conversations).groupBy("conv_id", "block", "turn", "a", "b").agg(F.lit(1).alias("n"))
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"), F.expr("bit_xor(a)").alias("a"), F.expr("bit_xor(b)").alias("b")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = stored(blocks.select(
        "conv_id", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.expr("bit_xor(a)").over(earlier), F.lit(0)).alias("a_before"),
        F.coalesce(F.expr("bit_xor(b)").over(earlier), F.lit(0)).alias("b_before"),
        F.sum("n").over(whole).alias("n_turns"),
        F.expr("bit_xor(a)").over(whole).alias("a_whole"), F.expr("bit_xor(b)").over(whole).alias("b_whole"),
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull().alias("is_last"),
    ), "conversation-blocks")
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        turns.select(
            "conv_id", "block", F.count("*").over(so_far).alias("n"),
            F.expr("bit_xor(a)").over(so_far).alias("a"), F.expr("bit_xor(b)").over(so_far).alias("b"),
        )
        .join(blocks, ["conv_id", "block"])
        .select(
            (F.col("n") + F.col("n_before")).alias("n_turns"), "n_turns",
            F.col("a").bitwiseXOR(F.col("a_before")).alias("a"), F.col("b").bitwiseXOR(F.col("b_before")).alias("b"),
        )
        .toDF("n_turns", "n_whole", "a", "b")
        .filter("n_turns < n_whole").select("n_turns", "a", "b").distinct()
    )
    wholes = (
        blocks.filter("is_last").groupBy("n_turns", F.col("a_whole").alias("a"), F.col("b_whole").alias("b"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    return wholes.join(prefixes, ["n_turns", "a", "b"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render(conversations: DataFrame) -> DataFrame:
    """Training text of every maximal conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text``.  A part
    holds the turns of one block of 256 turn numbers, so all but very long
    conversations have the one part 0; parts in order make the whole text.
    Each turn is ``<|im_start|>role``, its text and ``<|im_end|>``.  The same
    markers within a text are broken up by a blank.  A null role is
    ``unknown``, a null text is empty, and unnumbered turns come first, in
    parts with negative numbers.
    """
    kept = stored(maximal_conversations(conversations), "conversations")
    harmless = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), harmless, F.lit("<|im_end|>\n"))
    rendered = _turns(conversations).select("conv_id", "block", F.struct("turn", "a", "b", turn.alias("text")).alias("turn"))
    return (
        rendered.join(kept, "conv_id")
        .groupBy("conv_id", F.col("block").alias("part"), "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_set("turn")).alias("turns"))
        .select("conv_id", "part", "n_turns", "n_copies", F.array_join("turns.text", "").alias("text"))
    )

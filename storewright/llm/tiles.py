"""Compare the rows of groups with each other, however large a group is.

A large group is dealt into blocks, and each pair of blocks is a tile.  Tiles
are of bounded size and spread over all tasks, and every pair of rows of a
group meets in exactly one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.llm.storage import stored


def in_tiles(rows: DataFrame, group: Column, row_id: Column, weight: Column, most: float) -> DataFrame:
    """``rows`` once for each tile they are in, with ``tile``, ``block`` and ``across``.

    Blocks of a group get about ``most`` of ``weight``.  In a tile with
    ``across``, only pairs of rows with different ``block`` are to be compared.
    Join what the comparison needs, then call ``by_tile``.
    """
    rows = rows.withColumns({"tile_group": F.xxhash64(group), "tile_weight": weight})
    sizes = rows.groupBy("tile_group").agg(F.sum("tile_weight").alias("weight"))
    large = stored(sizes.filter(F.col("weight") > most).select(
        F.col("tile_group").alias("large_group"), F.ceil(F.col("weight") / most).cast("int").alias("blocks")
    ), "large-groups")
    n = F.coalesce("blocks", F.lit(1))
    rows = rows.join(large, F.col("tile_group") == F.col("large_group"), "left").withColumn("blocks", n)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), row_id), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("tile_group", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.withColumns({"tile": tile, "across": F.col("block") != F.col("other")})
    return rows.drop("tile_group", "tile_weight", "large_group", "blocks", "other")


def by_tile(rows: DataFrame) -> DataFrame:
    """``rows`` with each tile's together, for ``each_tile``."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after the other, from batches sorted by ``tile``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        tile = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1), len(tile)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column("tile")[0].as_py() != tile[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    found = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while len(a):
        lower = found.copy()
        np.minimum.at(lower, a, found[b])
        lower = lower[lower]
        if (lower == found).all():
            break
        found = lower
    return found


def vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A matrix of equally long float lists without nulls."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)

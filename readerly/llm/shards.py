"""A uniform shuffle of rows into shards of exact sizes.

Rows lie in cells. A hypergeometric matrix says how many rows of each cell go to
each shard: it has the distribution that a shuffle of the whole table would give,
and its sums are the exact sizes of cells and shards. Each cell is permuted by
itself and dealt out by these counts, and each shard is permuted again on arrival,
in blocks that follow one another. No task sorts more than one cell or one block.
"""

from __future__ import annotations

from math import ceil, e, floor, lgamma, log, log1p

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# numpy's generator takes totals below this.
NUMPY_DRAWS_BELOW = 10**9
MOST_COUNTS = 4_000_000


def communication_matrix(sources: list[int], targets: list[int], rng: np.random.Generator) -> np.ndarray:
    """Counts by source and target with the given sums, distributed as in a uniform shuffle."""
    matrix = np.zeros((len(sources), len(targets)), np.int64)
    left = np.array(targets, np.int64)
    for i, rows in enumerate(sources):
        rest, room = int(rows), int(left.sum())
        for j, size in enumerate(left.tolist()):
            drawn = _hypergeometric(size, room - size, rest, rng)
            matrix[i, j] = drawn
            rest, room = rest - drawn, room - size
        left -= matrix[i]
    return matrix


def _hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` rows are good, for totals of any size.

    Beyond numpy's range a point is drawn under a bell-shaped hat and kept if it lies
    under the distribution (ratio of uniforms), so no limit law stands in for the exact one."""
    total = good + bad
    if total < NUMPY_DRAWS_BELOW:
        return int(rng.hypergeometric(good, bad, drawn))
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    mode = (drawn + 1) * (good + 1) // (total + 2)
    centre = drawn * good / total + 0.5
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / (total - 1)) + 0.5) ** 0.5
    # Width of the hat for any distribution of this kind: sqrt(8/e) deviations and a constant.
    width = (8 / e) ** 0.5 * spread + 3 - 2 * (3 / e) ** 0.5
    while True:
        height = 1 - rng.random()
        found = floor(centre + width * (rng.random() - 0.5) / height)
        if least <= found <= most and 2 * log(height) <= _log_share(found, mode, good, bad, drawn):
            return found


def _log_share(found: int, mode: int, good: int, bad: int, drawn: int) -> float:
    """Log of how likely ``found`` good rows are, against the likeliest number ``mode``."""
    parts = ((mode, found), (good - mode, good - found), (drawn - mode, drawn - found), (bad - drawn + mode, bad - drawn + found))
    return sum(_log_factorial_ratio(a, b) for a, b in parts)


def _log_factorial_ratio(a: int, b: int) -> float:
    """log(a! / b!), taken as one difference so that large arguments lose no digits."""
    if min(a, b) < 1000:
        return lgamma(a + 1) - lgamma(b + 1)
    # Stirling's series; what it leaves out is below 1e-15 here.
    step = a - b
    return step * log(b) + (a + 0.5) * log1p(step / b) - step + (1 / a - 1 / b) / 12 - (1 / a**3 - 1 / b**3) / 360


def shuffle_into_shards(
    rows: DataFrame, shards: int, keys: tuple[str, ...] = ("doc_id", "text"), seed: int = 0, rows_per_task: int = 200_000
) -> DataFrame:
    """All columns of ``rows`` with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, the first shards being the larger ones;
    ``slot`` counts from 0 in each shard without gaps. ``keys`` tell rows apart and
    with ``seed`` fix the result; rows equal in them, NULLs included, are
    interchangeable. Columns ``shard`` and ``slot`` of the input are replaced.

    Cells hold about ``rows_per_task`` rows until cells times shards reach
    ``MOST_COUNTS``; from there on cells grow, and their sorts spill.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    cells = min(max(ceil(total / rows_per_task), 8), max(MOST_COUNTS // shards, 1))
    blocks = max(ceil(total / shards / rows_per_task), 1)
    placed = rows.withColumns({
        "_cell": F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(cells)),
        "_in_cell": F.xxhash64(F.lit(seed + 1), *keys),
        "_in_shard": F.xxhash64(F.lit(seed + 2), *keys),
    })
    counted = dict(placed.groupBy("_cell").count().toLocalIterator())
    matrix = communication_matrix(
        [counted.get(c, 0) for c in range(cells)],
        [total // shards + (s < total % shards) for s in range(shards)],
        np.random.default_rng(seed),
    )
    # Bounded by MOST_COUNTS counts, whatever the size of the table.
    upto = rows.sparkSession.createDataFrame(
        [(c, counts.tolist()) for c, counts in enumerate(matrix.cumsum(axis=1))], "_cell long, _upto array<long>"
    )
    in_cell = Window.partitionBy("_cell").orderBy("_in_cell", "_in_shard")

    def dealt(frame: DataFrame) -> DataFrame:
        return (
            frame.withColumn("_rank", F.row_number().over(in_cell))
            .join(F.broadcast(upto), "_cell")
            .withColumn("shard", F.size(F.filter("_upto", lambda last: last < F.col("_rank"))))
            .withColumn("_block", F.pmod("_in_shard", F.lit(blocks)))
            .drop("_cell", "_in_cell", "_rank", "_upto")
        )

    # Where each block of a shard starts is counted on the hashes alone.
    sizes = dealt(placed.select("_cell", "_in_cell", "_in_shard")).groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy("shard", "_block").orderBy("_in_shard")
    return (
        dealt(placed)
        .withColumn("_at", F.row_number().over(in_block) - 1)
        .join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_at"))
        .select(*rows.columns, "shard", "slot")
    )

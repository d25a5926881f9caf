"""Moving documents between shards so that sizes fit new capacities and the fewest bytes move.

Rows of each old shard fall into a fixed number of blocks by a hash.  Only the blocks' sizes reach the
driver.  A minimum-cost flow from old to new shards, in which staying is free and moving costs one per
byte, says how much goes where; blocks are then dealt out to match it.  Only shards that lose or gain
blocks are written again, to a new folder; the others' files stay as they are.  A shard that loses all its
rows has no files there, and its old ones are no longer read.
"""

from __future__ import annotations

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.workspace import output_path

BLOCKS_PER_SHARD = 256


def equal_capacities(total: int, n_shards: int) -> list[int]:
    """``total`` in ``n_shards`` parts that differ by one at most."""
    return [total // n_shards + (i < total % n_shards) for i in range(n_shards)]


def cheapest_flow(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, with the fewest bytes leaving their shard.

    ``capacities`` must hold the sum of ``sizes``.  Flow is added along the cheapest path from an old
    shard with bytes left to a new one with room, which may send earlier flow another way.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(sizes), list(capacities)
    while any(left):
        cost = {("old", i): 0 for i, n in enumerate(left) if n}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for i in range(len(sizes)):
                for j in range(len(capacities)):
                    steps = [(("old", i), ("new", j), int(i != j))]
                    if flow[i, j]:
                        steps.append((("new", j), ("old", i), -int(i != j)))
                    for a, b, price in steps:
                        if a in cost and cost[a] + price < cost.get(b, 1 << 30):
                            cost[b], came[b], changed = cost[a] + price, a, True
        node = min((("new", j) for j, n in enumerate(room) if n and ("new", j) in cost), key=cost.__getitem__)
        path = [node]
        while path[-1] in came:
            path.append(came[path[-1]])
        pairs = [(b, a) for a, b in zip(path, path[1:])]
        back = [flow[b[1], a[1]] for a, b in pairs if a[0] == "new"]
        amount = min(left[path[-1][1]], room[node[1]], *back)
        for a, b in pairs:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[-1][1]] -= amount
        room[node[1]] -= amount
    return {pair: n for pair, n in flow.items() if n}


def place_blocks(blocks: dict[tuple[int, int], int], n_old: int, capacities: list[int]) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(old shard, number)``, given the blocks' bytes.

    Large blocks go first, each to the shard whose share of the flow has most room left.  What whole
    blocks can't match exactly is evened out by moving blocks from the fullest to the emptiest shard.
    """
    sizes = [0] * n_old
    for (old, _), size in blocks.items():
        sizes[old] += size
    share = cheapest_flow(sizes, capacities)
    placed: dict[tuple[int, int], int] = {}
    extra = [-n for n in capacities]
    for block, size in sorted(blocks.items(), key=lambda item: (-item[1], item[0])):
        own = [j for i, j in share if i == block[0]] or [block[0] % len(capacities)]
        best = max(own, key=lambda j: (share.get((block[0], j), 0), j == block[0], -j))
        share[block[0], best] = share.get((block[0], best), 0) - size
        placed[block] = best
        extra[best] += size
    members: dict[int, set] = defaultdict(set)
    for block, shard in placed.items():
        members[shard].add(block)
    for _ in range(len(blocks)):
        empty = min(range(len(extra)), key=extra.__getitem__)
        # A shard may be full of one block that is too large to move; then the next one gives.
        for full in sorted(range(len(extra)), key=extra.__getitem__, reverse=True):
            gap = extra[full] - extra[empty]
            fitting = [b for b in members[full] if 0 < blocks[b] < gap]
            if fitting:
                break
        else:
            break
        block = min(fitting, key=lambda b: (abs(gap - 2 * blocks[b]), b))
        members[full].remove(block)
        members[empty].add(block)
        placed[block] = empty
        extra[full] -= blocks[block]
        extra[empty] += blocks[block]
    return placed


def _written(rows: DataFrame, shard: str) -> DataFrame:
    """``rows`` as read from a new folder that has a folder for each shard."""
    path = output_path(rows.sparkSession, "work", uuid4().hex)
    rows.write.option("compression", "zstd").partitionBy(shard).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reshard(
    rows: DataFrame, size: Column | str, old_shard: str, n_old: int, n_shards: int, spread: Column, columns: list[Column | str] | None = None
) -> DataFrame:
    """Write ``rows`` as old shards, write the changed ones anew, and read all rows from the new shards' files.

    ``size`` gives a row's bytes, ``old_shard`` names a column of numbers from 0 to ``n_old - 1``.  ``spread``
    is a hash that deals the rows of a shard into blocks; it should tell rows apart.  New shards are of near
    equal size.  The result has ``columns``, by default all, with ``old_shard``, ``shard``, ``slot`` (from 0
    without gaps in each shard) and ``rewritten``, true for all rows of shards that rows left or entered.
    """
    spark = rows.sparkSession
    block = F.pmod(spread, F.lit(BLOCKS_PER_SHARD)).cast("int").alias("_block")
    old = _written(rows, old_shard)
    stats = old.groupBy(old_shard, block).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    blocks = {(row[0], row[1]): row["bytes"] for row in stats}
    placed = place_blocks(blocks, n_old, equal_capacities(sum(blocks.values()), n_shards))
    changed = {shard for (old, _), new in placed.items() if old != new for shard in (old, new)}
    first, plan = [0] * n_shards, []
    for row in sorted(stats, key=lambda row: (row[0], row[1])):
        shard = placed[row[0], row[1]]
        plan.append((row[0], row[1], shard, first[shard]))
        first[shard] += row["n"]
    # One row for each block: at most n_old * BLOCKS_PER_SHARD.
    table = F.broadcast(spark.createDataFrame(plan, f"`{old_shard}` int, _block int, shard int, _first long"))

    is_changed = F.col(old_shard).isin(sorted(changed))
    moved = old.where(is_changed).withColumn("_block", block).join(table.drop("_first"), [old_shard, "_block"]).drop("_block")
    # Brought together by shard, so that the number of files doesn't grow with that of the tasks.
    new = _written(moved.hint("rebalance", "shard"), "shard").withColumn("rewritten", F.lit(True))
    kept = old.where(~is_changed).withColumns({"shard": F.col(old_shard), "rewritten": F.lit(False)})
    found = new.unionByName(kept)

    wanted = [name for name in rows.columns if name != old_shard] if columns is None else columns
    found = found.select(*wanted, old_shard, "shard", "rewritten", block, spread.alias("_spread"))
    order = Window.partitionBy(old_shard, "_block").orderBy("_spread")
    return (
        found.withColumn("_place", F.row_number().over(order))
        .join(table.drop("shard"), [old_shard, "_block"])
        .withColumn("slot", F.col("_first") + F.col("_place") - 1)
        .drop("_block", "_spread", "_first", "_place")
    )

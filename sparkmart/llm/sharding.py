"""Reshard a corpus by minimum-cost flow.

The corpus lies in old shards of any sizes and shall fill new shards of given
capacities while moving as few bytes as possible. Spark sums bytes by old shard
and hash block; the driver solves the flow between shards (a table of shards x
shards) and deals the blocks of each old shard to the shards that the flow
names. Rows never pass through the driver: it sees at most
``blocks_per_shard`` + 1 sums per capacity's worth of data.

Shards that gain or lose rows are written anew, whole rows and all, into a folder
of their own. The old files are left alone, so that readers are not disturbed.

NULL and empty texts count as 16 bytes of overhead. Copies and rows that repeat
an id are placed like any other row.
"""

from __future__ import annotations

import heapq
import uuid
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.llm.tables import stored
from sparkmart.session import checkpoint_dir

ROW_OVERHEAD = 16
# Files that share a shard at least, so that no task writes a whole one.
FILES_PER_SHARD = 8


def transfer_costs(old: int, new: int) -> np.ndarray:
    """A byte that stays in its shard is free, a byte that moves costs 1."""
    return 1.0 - np.eye(old, new)


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard to each new one at least total cost.

    Successive shortest paths over the shard graph; total capacity must cover the supply.
    """
    n, m = len(supply), len(capacity)
    flow, left, room = np.zeros((n, m), np.int64), np.array(supply, np.int64), np.array(capacity, np.int64)
    while left.any():
        # Distances from any shard with bytes left; a used arc may be walked back at its negative cost.
        distance, reach = np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)
        came, back = np.full(m, -1), np.full(n, -1)
        while True:
            through = distance[:, None] + cost
            nearer = through.min(axis=0) < reach - 1e-12
            came[nearer], reach[nearer] = through.argmin(axis=0)[nearer], through.min(axis=0)[nearer]
            returned = np.where(flow > 0, reach[None, :] - cost, np.inf)
            closer = returned.min(axis=1) < distance - 1e-12
            if not nearer.any() and not closer.any():
                break
            back[closer], distance[closer] = returned.argmin(axis=1)[closer], returned.min(axis=1)[closer]
        to = int(np.where(room > 0, reach, np.inf).argmin())
        path, j = [], to
        while True:
            i = int(came[j])
            path.append((i, j))
            if back[i] < 0:
                break
            j = int(back[i])
        amount = min([left[path[-1][0]], room[to], *(flow[path[k][0], path[k + 1][1]] for k in range(len(path) - 1))])
        for k, (i, j) in enumerate(path):
            flow[i, j] += amount
            if k + 1 < len(path):
                flow[i, path[k + 1][1]] -= amount
        left[path[-1][0]] -= amount
        room[to] -= amount
    return flow


@dataclass
class Block:
    old: int
    block: int
    size: int
    rows: int


def deal_blocks(blocks: list[Block], flow: np.ndarray, capacity: list[int]) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block): follow the flow, then even out what whole blocks leave over."""
    need, placed, loads = flow.astype(float), {}, [0] * len(capacity)
    for b in sorted(blocks, key=lambda b: (-b.size, b.old, b.block)):
        to = int(need[b.old].argmax())
        placed[b.old, b.block] = to
        need[b.old, to] -= b.size
        loads[to] += b.size
    held = defaultdict(list)
    for b in blocks:
        held[placed[b.old, b.block]].append(b)
    excess = lambda j: loads[j] - capacity[j]
    heap = [(-excess(j), j) for j in range(len(capacity))]
    heapq.heapify(heap)
    while heap:
        over, high = heapq.heappop(heap)
        if -over != excess(high):
            continue
        low = min(range(len(capacity)), key=excess)
        gap = excess(high) - excess(low)
        fitting = [b for b in held[high] if 0 < b.size < gap]
        if not fitting:
            continue
        b = min(fitting, key=lambda b: (abs(gap / 2 - b.size), b.old, b.block))
        held[high].remove(b)
        held[low].append(b)
        placed[b.old, b.block] = low
        loads[high] -= b.size
        loads[low] += b.size
        heapq.heappush(heap, (-excess(high), high))
        heapq.heappush(heap, (-excess(low), low))
    return placed


def row_size(text: Column) -> Column:
    """Bytes that a row takes: its UTF-8 text and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def text_crc(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def reshard(docs: DataFrame, old_shard: Column, shards: int = 40, old_shards: int = 40, blocks_per_shard: int = 200,
            text: str = "text", key: str = "doc_id", path: str | None = None) -> DataFrame:
    """Bring every row into one of ``shards`` shards of near equal bytes and write the shards that change.

    ``old_shard`` is the number (0 to ``old_shards`` - 1) of the shard that holds the row now.
    The changed shards go to ``path``, a new folder (by default one among the checkpoints); see ``rewrite_affected``.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot``, the row's
    place in its shard, without gaps from 0. Rows of written shards are read from their files.
    Columns of ``docs`` named ``old_shard`` or ``shard`` give way to the new ones in the files.
    """
    path = path or f"{checkpoint_dir(docs.sparkSession)}/shards-{uuid.uuid4().hex}"
    measured = [F.col(key).alias("doc_id"), row_size(F.col(text)).alias("size"), text_crc(F.col(text)).alias("text_crc32"), old_shard.cast("int").alias("old_shard")]
    rows = stored(docs.select(*measured), "shard-rows")
    held = {r["old_shard"]: r["bytes"] for r in rows.groupBy("old_shard").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(held.values())
    # Blocks of like size: a large old shard is cut into more of them.
    cuts = [max(1, round(held.get(i, 0) * shards * blocks_per_shard / max(total, 1))) for i in range(old_shards)]
    cut = F.element_at(F.array(*[F.lit(c) for c in cuts]), F.col("old_shard") + 1)
    block = F.pmod(F.xxhash64("doc_id", "text_crc32"), cut.cast("long")).cast("int")
    blocked = rows.withColumn("block", block)
    sums = blocked.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("docs")).collect()
    blocks = [Block(r["old_shard"], r["block"], r["bytes"], r["docs"]) for r in sums]
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    placed = deal_blocks(blocks, minimum_cost_flow([held.get(i, 0) for i in range(old_shards)], capacity, transfer_costs(old_shards, shards)), capacity)
    filled, table = [0] * shards, []
    for b in sorted(blocks, key=lambda b: (b.old, b.block)):
        shard = placed[b.old, b.block]
        table.append((b.old, b.block, shard, filled[shard]))
        filled[shard] += b.rows
    dealt = F.broadcast(rows.sparkSession.createDataFrame(table, "old_shard int, block int, shard int, first_slot long"))
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *measured).withColumn("block", block).join(dealt, ["old_shard", "block"])
    whole = carried.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("old_shard", "shard")], "old_shard", "shard")
    affected = rewrite_affected(whole, path, text, key)
    written = written_rows(docs.sparkSession, path, whole.schema, text, key)
    if {shard for _, _, shard, _ in table} <= set(affected):
        return written
    # Rows of the other shards are numbered within their small block; the block's first slot is known.
    within = F.row_number().over(Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")) - 1
    staying = blocked.join(dealt.where(~F.col("shard").isin(affected)), ["old_shard", "block"]).withColumn("place", within)
    return written.unionByName(staying.select("doc_id", "size", "text_crc32", "old_shard", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def rewrite_affected(rows: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> list[int]:
    """Write the shards that gain or lose rows as ``shard=N`` folders under ``path``, which must be new.

    ``rows`` are whole rows with their ``old_shard`` and ``shard``. Returns the affected shards: their
    folders here take the place of the old ones, and one without a folder here has no rows any more.
    All other shards stay valid where they are.
    """
    moved = rows.where("shard <> old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    affected = sorted(r[0] for r in moved.distinct().collect())
    spread = rows.where(F.col("shard").isin(affected)).repartition("shard", F.pmod(F.xxhash64(key, text), F.lit(FILES_PER_SHARD)))
    spread.sortWithinPartitions("shard", key, text).write.partitionBy("shard").parquet(path)
    return affected


def written_rows(spark: SparkSession, path: str, schema: StructType, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of written shards, each with its ``slot``: the rows in earlier files of its shard and before it in its own."""
    files = spark.read.schema(schema).parquet(path).select(
        F.col(key).alias("doc_id"), row_size(F.col(text)).alias("size"), text_crc(F.col(text)).alias("text_crc32"), "old_shard", "shard",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    counts = files.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    firsts = stored(counts.select("file", F.coalesce(earlier, F.lit(0)).alias("first_slot")), "shard-files")
    return files.join(F.broadcast(firsts), "file").select("doc_id", "size", "text_crc32", "old_shard", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))

"""Interleaving of sources to target weights by proportionate-fair scheduling.

The texts of a source are cut into blocks of equal length.  With weight w,
block j of a source is released at slot j / w and due by slot (j + 1) / w;
the released block with the earliest deadline takes the slot.  At any slot
each source is then less than one block away from its weight.

Weights are taken as they are, for every source.  When a source has run out,
its slots are passed over and the others keep their proportions; no document
is dropped or repeated.  The schedule has one number for each block, not for
each document.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_CHARS = 65_536
# A source is ordered in shards of about so many characters.
SHARD_CHARS = 64_000_000
# Blocks of a source in one row of the schedule.
RUN = 1024
OTHERS = ""
# Slots beyond this one are not told apart when they are planned.
LAST = 2.0**62


def slots_of(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, np.ndarray]:
    """Slots that each source's blocks take, earliest deadline first.

    A source without weight takes slots that no other needs.
    """
    total = sum(weights[s] for s in blocks)
    slots = {s: np.zeros(n, np.int64) for s, n in blocks.items()}
    names, sizes = list(blocks), np.array(list(blocks.values()), np.int64)
    owner = np.repeat(np.arange(len(names)), sizes)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = np.array([weights[s] for s in names], float)[owner]
    weighs = weight > 0
    release, due = np.zeros(len(owner)), np.full(len(owner), LAST)
    release[weighs] = np.minimum(np.floor(number[weighs] * total / weight[weighs]), LAST)
    due[weighs] = np.minimum(np.ceil((number[weighs] + 1) * total / weight[weighs]), LAST)
    order = np.lexsort((due, release))
    waiting: list[tuple[float, int, int]] = []
    slot = 0
    for at, deadline, source, block in zip(*(x[order].tolist() for x in (release, due, owner, number))):
        while waiting and slot < at:
            _, first, taken = heapq.heappop(waiting)
            slots[names[first]][taken] = slot
            slot += 1
        slot = max(slot, int(at))
        heapq.heappush(waiting, (deadline, source, block))
    while waiting:
        _, first, taken = heapq.heappop(waiting)
        slots[names[first]][taken] = slot
        slot += 1
    return slots


def schedule(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text: str = "text",
             source: str = "source", power: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, default all) with its ``block``, ``slot`` and ``place`` in the source.

    ``weights`` maps sources to target weights; without them a source weighs
    its length to the ``power``.  Sources that are not listed, and documents
    without a source, share the entry of the empty name, by default the
    smallest weight.  Within a source documents come in the order of a hash;
    empty and null texts count as one character.  Reading by ``slot`` and
    ``place`` gives the mixture.
    """
    body = F.coalesce(F.char_length(F.col(f"`{text}`").cast("string")), F.lit(0))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.coalesce(F.col(f"`{source}`").cast("string"), F.lit(OTHERS)).alias("source"),
        F.greatest(body, F.lit(1)).cast("long").alias("chars"),
        F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text}`").cast("string")).alias("order"),
    )
    group: Column = F.col("source")
    if weights is not None:
        group = F.when(F.col("source").isin(list(weights)), F.col("source")).otherwise(OTHERS)
    rows = rows.withColumn("source", group)
    # One row per source.
    sizes = {r["source"]: r["chars"] for r in rows.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        target = {s: chars**power for s, chars in sizes.items()}
    else:
        target = {OTHERS: min(weights.values(), default=1.0)} | weights
    slots = slots_of(target, {s: -(-chars // BLOCK_CHARS) for s, chars in sizes.items()})
    shards = sum(sizes.values()) // SHARD_CHARS + 1

    rows = rows.withColumn("shard", F.pmod("order", F.lit(shards)))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "shard").agg(F.sum("chars").alias("chars")).select(
        "source", "shard", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start")
    )
    earlier = Window.partitionBy("source", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["source", "shard"]).select(
        "row", "source", (F.col("start") + F.coalesce(F.sum("chars").over(earlier), F.lit(0))).alias("place")
    )
    runs = [(s, i // RUN, own[i : i + RUN]) for s, own in slots.items() for i in range(0, len(own), RUN)]
    plan = pa.table({
        "source": pa.array([s for s, _, _ in runs], pa.string()), "run": pa.array([i for _, i, _ in runs], pa.int64()),
        "slots": pa.array([own for _, _, own in runs], pa.list_(pa.int64())),
    })
    block = F.floor(F.col("place") / BLOCK_CHARS)
    placed = placed.withColumn("block", block).withColumn("run", F.floor(block / RUN))
    return placed.join(F.broadcast(docs.sparkSession.createDataFrame(plan)), ["source", "run"]).select(
        "row", "source", "block", F.get("slots", (F.col("block") % RUN).cast("int")).alias("slot"), "place"
    )


def interleave(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text: str = "text",
               source: str = "source") -> DataFrame:
    """All of ``docs``, sorted into the mixture."""
    return schedule(docs, weights, id_col, text, source).orderBy("slot", "place").select("row.*")

"""Interleaving sources so that every prefix of a corpus holds them in target proportions.

Each source's text is cut into blocks of equal size. With a share ``w``, the block number
``j`` of a source is released at slot ``(j - 1) / w`` and due by slot ``j / w``; giving each
slot to the released block with the earliest deadline keeps every source within one block of
its share at all times. Blocks grow with the corpus, so that their schedule stays small; each
document then finds its slot by arithmetic. When a source runs out, the others go on in their
own proportions: no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_BYTES = 1 << 16
MOST_BLOCKS = 1 << 17  # of a corpus; larger ones have larger blocks
MOST_SOURCES = 10_000
GROUP_ROWS = 20000
TEMPER = 0.5
OTHERS = "other sources"
FINE = 1 << 40  # shares are whole multiples of one part in so many


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[tuple[int, int]]]:
    """The phase and slot of every block of each source; a phase ends when a source runs out."""
    left = {lane: n for lane, n in blocks.items() if n > 0}
    given: dict[str, list[tuple[int, int]]] = {lane: [] for lane in left}
    first, phase = 0, 0
    while left:
        heaviest = sum(weights[lane] for lane in left)
        share = {lane: max(1, int(FINE * weights[lane] / heaviest)) for lane in left}
        whole = sum(share.values())
        waiting = [(0, lane, 1) for lane in sorted(left)]
        released: list[tuple[int, str, int]] = []
        slot = 0
        while len(left) == len(share):
            while waiting and waiting[0][0] <= slot:
                _, lane, j = heapq.heappop(waiting)
                heapq.heappush(released, (-(-j * whole // share[lane]), lane, j))
            _, lane, j = heapq.heappop(released)
            given[lane].append((phase, first + slot))
            heapq.heappush(waiting, (j * whole // share[lane], lane, j + 1))
            slot += 1
            left[lane] -= 1
            if not left[lane]:
                del left[lane]
        first, phase = first + slot, phase + 1
    return given


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", weights: Mapping[str, float] | None = None) -> DataFrame:
    """``docs`` with ``mix_phase``, ``mix_slot`` and ``mix_position``; sorted by the last it is mixed.

    ``weights`` maps sources to target shares of the text; by default each source weighs as
    the square root of its size. Sources without a weight, and any beyond the largest
    ``MOST_SOURCES``, share one lane; a null source is a source of its own. ``size`` is what a row adds to its source, null as 0. Within a source,
    order is by a hash of the key.
    """
    named = F.when(F.col(source).isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    sized = docs.withColumn("mix_lane", named).withColumn("mix_size", F.coalesce(size.cast("long"), F.lit(0)) + 1)
    totals = sized.groupBy("mix_lane").agg(F.sum("mix_size").alias("bytes"), F.count("*").alias("rows"))
    if weights is not None:
        totals = totals.where(F.col("mix_lane").isin([f"={name}" for name in weights]))
    largest = totals.orderBy(F.desc("bytes"), "mix_lane").limit(MOST_SOURCES).collect()
    overall = sized.agg(F.sum("mix_size").alias("bytes"), F.count("*").alias("rows")).first()
    rest = (overall["bytes"] or 0) - sum(r["bytes"] for r in largest)
    size_of = {r["mix_lane"]: r["bytes"] for r in largest} | ({OTHERS: rest} if rest else {})
    share = {lane: n**TEMPER for lane, n in size_of.items()}
    if weights is not None:
        share = {lane: max(1e-9, weights.get(lane[1:], min(weights.values(), default=1.0))) for lane in size_of}
    block_bytes = max(BLOCK_BYTES, -(-(overall["bytes"] or 0) // MOST_BLOCKS))
    given = schedule({lane: -(-n // block_bytes) for lane, n in size_of.items()}, share)
    plan = [{"lane": lane, "phases": [p for p, _ in taken], "slots": [s for _, s in taken]} for lane, taken in given.items()]

    lane = F.when(F.col("mix_lane").isin([r["mix_lane"] for r in largest]), F.col("mix_lane")).otherwise(F.lit(OTHERS))
    groups = -(-overall["rows"] // GROUP_ROWS) or 1
    order = F.xxhash64(F.lit("order"), F.col(key))
    dealt = sized.withColumn("mix_lane", lane).withColumn("mix_group", F.pmod(F.xxhash64(key), F.lit(groups)))
    before_group = Window.partitionBy("mix_lane").orderBy("mix_group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = (
        dealt.groupBy("mix_lane", "mix_group")
        .agg(F.sum("mix_size").alias("mix_before"))
        .withColumn("mix_before", F.coalesce(F.sum("mix_before").over(before_group), F.lit(0)))
    )
    in_group = Window.partitionBy("mix_lane", "mix_group").orderBy(order, key).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        dealt.withColumn("mix_within", F.coalesce(F.sum("mix_size").over(in_group), F.lit(0)))
        .join(groups_before, ["mix_lane", "mix_group"])
        .withColumn("mix_at", F.col("mix_before") + F.col("mix_within"))
        .withColumn("mix_block", F.floor(F.col("mix_at") / block_bytes).cast("int"))
    )
    fields = "mix_lane string, mix_phases array<int>, mix_slots array<int>"
    taken = F.from_json(F.lit(json.dumps([{f"mix_{name}": value for name, value in row.items()} for row in plan])), f"array<struct<{fields}>>")
    slots = docs.sparkSession.range(1).select(F.inline(taken))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("mix_phase", "mix_slot", "mix_position")]
    slot = F.get("mix_slots", F.col("mix_block"))
    return placed.join(F.broadcast(slots), "mix_lane").select(
        *kept,
        F.get("mix_phases", F.col("mix_block")).alias("mix_phase"),
        slot.alias("mix_slot"),
        (slot.cast("long") * block_bytes + F.col("mix_at") % block_bytes).alias("mix_position"),
    )

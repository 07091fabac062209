"""Which messages a stream has delivered before, at about one bit a message.

Every micro-batch stores the ids it brought as bitmaps, one per block of 32,768 ids. Copies are
found by comparing its bitmaps with the earlier ones of the same blocks, so rows meet a bitmap
only where ids repeat. A message counts however late it arrives. Ids should be dense, as
message counters and offsets are; each stray id costs a bitmap of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate.sinks.files import compact, read_batches, write_batch

SEEN_SCHEMA = T.StructType([T.StructField("block", T.LongType()), T.StructField("ids", T.BinaryType())])
COMPACT_EVERY = 50
MOST_BLOCKS = 1000


def _merge(marks: DataFrame) -> DataFrame:
    merged = marks.groupBy("block").agg(F.bitmap_or_agg("ids").alias("ids"), F.max("batch_id").alias("batch_id"))
    return merged.repartitionByRange("block").sortWithinPartitions("block")


def first_deliveries(rows: DataFrame, location: str, batch_id: int, key: str = "seq") -> DataFrame:
    """The rows of a micro-batch whose id no earlier one had, each id once.

    ``location`` keeps the ids of one stream. To call again for the same micro-batch gives the
    same rows. ``rows`` is read several times, so callers should persist it; rows without an id
    are all kept.
    """
    spark = rows.sparkSession
    if batch_id % COMPACT_EVERY == 0:
        compact(spark, location, SEEN_SCHEMA, before=batch_id, merge=_merge)
    ids = rows.select(key).where(F.col(key).isNotNull())
    block, bit = F.bitmap_bucket_number(key), F.bitmap_bit_position(key)
    write_batch(ids.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("ids")).coalesce(1), location, batch_id)
    marks = read_batches(spark, location, SEEN_SCHEMA, keep_batch_id=True).where(F.col("batch_id") == batch_id).drop("batch_id")

    repeated = ids.groupBy(key).count().where("count > 1").select(key)
    once = rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key]))

    blocks = [r["block"] for r in marks.select("block").limit(MOST_BLOCKS + 1).collect()]
    earlier = read_batches(spark, location, SEEN_SCHEMA, before=batch_id)
    if blocks:  # lets the scan skip other blocks; with very many, all between the ends are read
        near = F.col("block").isin(blocks)
        if len(blocks) > MOST_BLOCKS:
            ends = marks.agg(F.min("block"), F.max("block")).first()
            near = F.col("block").between(*ends)
        earlier = earlier.where(near)
    known = earlier.groupBy("block").agg(F.bitmap_or_agg("ids").alias("ids"))
    both = known.unionByName(marks).groupBy("block").agg(F.bitmap_and_agg("ids").alias("both"), F.count("*").alias("n"))
    again = both.where((F.col("n") == 2) & (F.bitmap_count("both") > 0)).select("block", "both")
    byte = F.conv(F.hex(F.substring("both", F.expr("int(bit div 8 + 1)"), F.lit(1))), 16, 10).cast("long")
    seen = (
        ids.select(key, block.alias("block"), bit.alias("bit"))
        .join(again, "block")
        .where(F.getbit(byte, F.expr("int(bit % 8)")) == 1)
        .select(key)
    )
    return once.join(seen, key, "left_anti")

"""Drop rows that a join on ids would drop, before the join moves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB in all, whatever the number of ids.
FILTER_BITS = 2**26


def _slot(name: str) -> Column:
    return F.pmod(F.xxhash64(F.col(name).cast("bigint")), F.lit(FILTER_BITS)) + 1


def likely_among(rows: DataFrame, ids: DataFrame, name: str = "doc_id") -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and a few others whose id shares a bit with one.

    Meant to go before a join of wide rows with few ids.  Each id sets one bit of a bitmap
    of fixed size, which is sent to every task.  The more ids there are, the more other rows
    pass; the join then removes them, so the result never depends on the filter.
    """
    bits = ids.select(F.bitmap_bucket_number(_slot(name)).alias("_part"),
                      F.bitmap_bit_position(_slot(name)).alias("_bit"))
    maps = bits.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    place = F.bitmap_bit_position(_slot(name))
    byte = F.conv(F.hex(F.substring("_map", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", F.bitmap_bucket_number(_slot(name))).join(F.broadcast(maps), "_part")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))

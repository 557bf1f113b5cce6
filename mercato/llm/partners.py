"""Rows that surely have no partner in another table, told without a shuffle.

The other table's keys set bits in a bitmap of fixed size, which is small enough to broadcast
however large the table is. A row whose bit is not set has no partner there, so it need not
be moved for the join. A bit that is set proves nothing: those rows still have to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

BITS = 1 << 26  # 8 MB
_BLOCK = 1 << 15  # bits in one row of the bitmap, as bitmap_construct_agg makes them


def _place(keys: tuple[str, ...]):
    bit = F.pmod(F.xxhash64(*keys), F.lit(BITS))
    return F.floor(bit / _BLOCK).cast("int"), F.pmod(bit, F.lit(_BLOCK))


def mark_partners(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Add `may_match` to `rows`: false only where `others` has no row with the same `keys`.

    NULL keys count as equal. The keys must have the same types in both tables.
    """
    block, bit = _place(keys)
    bitmap = stored(others.select(block.alias("_block"), bit.alias("_bit")).repartition("_block")
                    .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits")), "key-bitmap")
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return (rows.withColumn("_block", block).join(F.broadcast(bitmap), "_block", "left")
            .select(*(rows[c] for c in rows.columns), F.coalesce(is_set, F.lit(False)).alias("may_match")))

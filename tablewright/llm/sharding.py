"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size.  Shards take
turns, each claiming its best free slot, until the table is full; every shard then owns the same
number of slots, give or take one.  A document's slot is the hash of its id, so placing it is one
look into the table, which every task holds.  When a shard comes or goes, few others' slots move.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime; at least a hundred times the number of shards keeps their shares within one per cent.
TABLE_SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the index of the shard that claims it; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards cannot share {slots} slots")

    def number(name: str, use: bytes) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8, person=use).digest(), "little")

    at = [number(s, b"first") % slots for s in shards]
    step = [number(s, b"step") % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The table as rows ``slot``, ``shard``; two bytes a slot travel in the plan."""
    owners = b"".join(o.to_bytes(2, "big") for o in slot_owners(shards, slots))
    owner = F.conv(F.hex(F.substring(F.lit(owners), F.col("id").cast("int") * 2 + 1, F.lit(2))), 16, 10)
    return spark.range(slots).select(F.col("id").alias("slot"), owner.cast("int").alias("shard"))


def place(
    docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` (an index into ``shards``) to each row.

    Rows with the same id go to the same shard; NULL ids share one slot.  The table is broadcast:
    its size is ``slots`` rows whatever the data.  Columns already named ``slot`` or ``shard`` are
    replaced."""
    table = lookup_table(docs.sparkSession, shards, slots)
    slot = F.pmod(F.xxhash64(id_col), F.lit(slots)).alias("slot")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("slot", "shard")]
    return docs.select(*kept, slot).join(F.broadcast(table), "slot").select(*kept, "slot", "shard")

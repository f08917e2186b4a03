"""Placement of documents on shards through a lookup table that shards fill in turn.

Every shard has its own order of preference over the slots of a table whose size is prime. The
shards take turns, each claiming the first slot on its list that is still free, until the table is
full. Shards get equal shares of the slots to within one, and when a shard is added or removed most
slots keep their owner, so few documents move.

A document's key hashes to a slot. The table has a fixed size, so it is broadcast, and placement
needs no shuffle and does not depend on how many documents share a source or a text.

Defined results: null keys share one slot, rows with equal keys go to the same shard, and an empty
table gives an empty result. Rows keep their columns; a column named like a result is replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table; prime, and at least a hundred times the number of shards.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not 0 < len(shards) <= slots // 100:
        raise ValueError(f"{len(shards)} shards; a table of {slots} slots serves 1 to {slots // 100}")
    if len(set(shards)) < len(shards):
        raise ValueError("two shards have the same name")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not prime, so preference orders would miss slots")
    preferences = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        preferences.append((int.from_bytes(digest[:8], "little") % slots,
                            int.from_bytes(digest[8:16], "little") % (slots - 1) + 1))
    owners, asked, free = [-1] * slots, [0] * len(shards), slots
    while free:
        for shard, (first, step) in enumerate(preferences[:free]):
            while owners[slot := (first + asked[shard] * step) % slots] >= 0:
                asked[shard] += 1
            owners[slot] = shard
        free -= min(free, len(shards))
    return owners


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and the name of the ``shard`` that holds each row."""
    owners = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "table_slot long, table_shard string")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.pmod(F.xxhash64(docs[key]), F.lit(slots)).alias("slot"))
    placed = rows.join(F.broadcast(table), F.col("slot") == F.col("table_slot"))
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("slot", "shard")],
                         "slot", F.col("table_shard").alias("shard"))

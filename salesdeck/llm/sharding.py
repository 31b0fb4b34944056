"""Consistent placement of rows on shards through a fixed lookup table.

Each shard walks its own permutation of the slots of a prime-sized table, and
the shards take turns claiming the next free slot of their walk. A key's hash
names a slot, so placing a row is one lookup. Shards hold equally many slots
(off by one at most), and adding a shard moves few keys.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.columns import unused
from salesdeck.llm.stored import stored

SLOTS = 65_537


def lookup_table(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of each slot. ``slots`` must be prime and exceed ``shards``."""
    if not 0 < shards < slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    digests = [hashlib.sha256(f"shard {s}".encode()).digest() for s in range(shards)]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for s in range(min(shards, free)):
            while table[position[s]] >= 0:
                position[s] = (position[s] + stride[s]) % slots
            table[position[s]] = s
            free -= 1
    return table


def with_shard(df: DataFrame, keys: list[str], shards: int, slots: int = SLOTS,
               out_col: str = "shard") -> DataFrame:
    """Add the shard (0 to ``shards`` - 1) of each row's ``keys``.

    The broadcast table has ``slots`` rows whatever the size of ``df``. Equal
    keys, null ones included, share a shard. A column already called
    ``out_col`` is replaced.
    """
    table = F.from_json(F.lit(json.dumps(lookup_table(shards, slots))), "array<int>")
    place = unused(df, "slot")
    # Stored, so that plans name the table instead of spelling out its slots.
    placed = stored(df.sparkSession.range(1, numPartitions=1).select(F.posexplode(table).alias(place, "_shard")))
    slot = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(slots)).cast("int")
    kept = [F.col(f"`{c}`") for c in df.columns if c != out_col]
    rows = df.select(*kept, slot.alias(place)).join(F.broadcast(placed.withColumnRenamed("_shard", out_col)), place)
    return rows.drop(place)

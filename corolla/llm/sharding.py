"""Even placement of rows on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming the first slot on its list that is still free, until
the table is full.  A row's key picks a slot and so its shard.  When a shard
is added or removed, few slots change hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import xxhash


def lookup_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """The shard number that owns each slot; shares differ by one slot at most."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every step visits all of them")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and no more than there are slots")
    place = [xxhash.xxh64_intdigest(name, seed=0) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=1) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], slots: int = 65_537) -> DataFrame:
    """``df`` with the slot and shard of each row by its key columns.

    Rows with equal keys, nulls included, share a shard.  The broadcast table has
    ``slots`` rows whatever the size of ``df``.  Columns named slot or shard are replaced.
    """
    table = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = df.sparkSession.createDataFrame(table, "slot int, shard string")
    keyed = df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot", "left").select(*keyed.columns, "shard")

"""A seen-key filter that grows with its keys and keeps its error rate.

A Bloom filter that takes more keys than it was sized for fills up and reports
nearly everything as seen. This one is a chain of filters (a scalable Bloom
filter). When the last one is full, another of twice the capacity and half the
error rate follows. The rates add up to less than the allowed one, however
many filters there are. A key counts as seen if any filter of the chain
reports it.

Keys that are reported already are not added again, so adding the same keys
twice changes nothing. Adding reads the filters and the new keys, never
earlier keys.

Each addition is a round with a folder of its own: the blocks of the filters
that it changed, and the list of all filters, which says for each the round
that holds its blocks. A round counts once its list is complete, so an addition
that was cut short leaves the last round in force.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators import bloom
from lading.session import list_dirs, path_exists, stored


@dataclass(frozen=True)
class Link:
    """One filter of the chain; ``held`` counts its keys and ``round`` says where its blocks lie."""

    place: int
    capacity: int
    num_blocks: int
    num_hashes: int
    held: int
    round: int


LINK_SCHEMA = "place int, capacity bigint, num_blocks int, num_hashes int, held bigint, round int"


class GrowingFilter:
    """The filter kept under ``root``, planned for ``planned`` keys at ``error_rate``."""

    def __init__(self, spark: SparkSession, root: str, planned: int = bloom.DEFAULT_CAPACITY,
                 error_rate: float = bloom.DEFAULT_ERROR_RATE):
        self.spark, self.root = spark, root.rstrip("/")
        self.planned, self.error_rate = max(1, planned), error_rate

    def rounds(self) -> list[int]:
        """Complete rounds, oldest first."""
        found = [int(d.removeprefix("round=")) for d in list_dirs(self.spark, self.root) if d.startswith("round=")]
        return sorted(n for n in found if path_exists(self.spark, f"{self._dir(n)}/links/_SUCCESS"))

    def _dir(self, number: int) -> str:
        return f"{self.root}/round={number}"

    def links(self) -> list[Link]:
        """The filters in force."""
        done = self.rounds()
        if not done:
            return []
        rows = self.spark.read.schema(LINK_SCHEMA).parquet(f"{self._dir(done[-1])}/links").collect()
        return sorted((Link(*row) for row in rows), key=lambda link: link.place)

    def blocks(self, link: Link) -> DataFrame:
        """The stored blocks of one filter."""
        every = self.spark.read.schema(bloom.FILTER_SCHEMA).parquet(f"{self._dir(link.round)}/blocks")
        return every.where(F.col("name") == str(link.place))

    def contains(self, probes: DataFrame, key: str) -> DataFrame:
        """``probes`` with ``maybe_seen``: whether any filter of the chain reports the key."""
        tested = probes.withColumn("maybe_seen", F.lit(False))
        for link in self.links():
            before = tested.withColumnRenamed("maybe_seen", "_before")
            tested = bloom.contains(before, key, self.blocks(link), (link.num_blocks, link.num_hashes)).select(
                *probes.columns, (F.col("_before") | F.col("maybe_seen")).alias("maybe_seen"))
        return tested

    def _next(self, links: list[Link]) -> Link:
        place = len(links)
        capacity = self.planned << place
        return Link(place, capacity, *bloom.size_for(capacity, self.error_rate / 2 ** (place + 1)), 0, -1)

    def add(self, keys: DataFrame, key: str) -> int:
        """Add the keys in column ``key`` and return how many were new. Null keys are skipped."""
        distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
        fresh = stored(self.contains(distinct, key).where("not maybe_seen").select(key), "new-keys")
        count = fresh.count()
        done, links = self.rounds(), self.links()
        if done and not count:
            return 0
        number = done[-1] + 1 if done else 0
        # Keys are dealt to the filters by hash, each filter getting the share that it has room for.
        share, dealt, changed = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40), 0, []
        while dealt < count or not links:
            if not links or links[-1].held >= links[-1].capacity:
                links.append(self._next(links))
            last = links[-1]
            take = min(count - dealt, last.capacity - last.held)
            low, high = (x / max(1, count) for x in (dealt, dealt + take))
            changed.append(self._with(last, fresh.where((share >= low) & (share < high)), key))
            links[-1] = replace(last, held=last.held + take, round=number)
            dealt += take
        blocks = changed[0]
        for more in changed[1:]:
            blocks = blocks.unionByName(more)
        # An earlier attempt at this round may have left blocks behind, but no list.
        blocks.write.mode("overwrite").parquet(f"{self._dir(number)}/blocks")
        self.spark.createDataFrame([astuple(link) for link in links], LINK_SCHEMA).coalesce(1).write.mode(
            "overwrite").parquet(f"{self._dir(number)}/links")
        return count

    def _with(self, link: Link, keys: DataFrame, key: str) -> DataFrame:
        """The blocks of ``link`` with ``keys`` added."""
        new = bloom.build(keys, key, str(link.place), link.num_blocks, link.num_hashes)
        return new if link.round < 0 else bloom.merge(self.blocks(link), new, str(link.place))

    def stored_bytes(self) -> int:
        """Bytes of bits that the filters take when every block is set."""
        return sum(link.num_blocks for link in self.links()) * bloom.BLOCK_BYTES


def rounds_of(order: Column, low: int, high: int, rounds: int) -> Column:
    """The number of the equal span, out of ``rounds`` from ``low`` to ``high``, that ``order`` lies in."""
    width = max(1, math.ceil((high - low + 1) / rounds))
    return F.floor((order - F.lit(low)) / F.lit(width)).cast("int")

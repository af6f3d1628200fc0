"""Repeated passes over all edges of a graph, on arrays.

Accounts are dealt into parts by a hash, and edges into blocks by the part of their source; the
edges of a part with popular accounts fill several blocks. The state of a loop has one row per part:
``ids`` in ascending order and ``state`` with a number or more for each. In a step each block meets
the state of its part and sums up what it has for each receiver; the sums travel to the receivers' parts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_EDGES = 500_000
_STATE = "part int, ids binary, state binary"


class EdgeBlocks:
    """Distinct edges ``src, dst, share``, kept as arrays until :meth:`release`."""

    def __init__(self, edges: DataFrame, block_edges: int = BLOCK_EDGES):
        source = edges.select("src", "dst", F.col("share").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
        # The number of parts depends on the edges alone, so that saved states fit in other sessions.
        self.parts = parts = max(1, -(-source.count() // block_edges))
        rows = source.select(self._part("src").alias("part"), self._part("dst").alias("to"), "src", "dst", "share")
        sizes = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_edges).cast("int").alias("blocks"))
        self.blocks_of = [1] * parts
        for part, blocks in sizes.collect():  # one row for each part
            self.blocks_of[part] = blocks
        self._sizes = source.sparkSession.createDataFrame([*enumerate(self.blocks_of)], "part int, blocks int")

        def packed(table: pa.Table) -> pa.Table:
            part, block, to, src, dst, share = (table[c].to_numpy() for c in ("part", "block", "to", "src", "dst", "share"))
            order = np.lexsort((dst, to))
            senders, sender = np.unique(src[order], return_inverse=True)
            ends = np.searchsorted(to[order], np.arange(parts), "right")
            arrays = [senders, sender.astype(np.int32), share[order], dst[order], ends]
            return pa.table([part[:1], block[:1], *([x.tobytes()] for x in arrays)],
                            ["part", "block", "senders", "sender", "share", "receiver", "ends"])

        dealt = rows.join(F.broadcast(self._sizes), "part").withColumn(
            "block", F.pmod(F.xxhash64("dst", "src"), "blocks").cast("int")).drop("blocks")
        blocks = dealt.groupBy("part", "block").applyInArrow(
            packed, "part int, block int, senders binary, sender binary, share binary, receiver binary, ends binary")
        self._blocks = blocks.repartition("part", "block").sortWithinPartitions("part", "block").persist(StorageLevel.MEMORY_AND_DISK)
        self._blocks.count()
        source.unpersist()

    def _part(self, account: str):
        return F.pmod(F.xxhash64(account), F.lit(self.parts)).cast("int")

    def release(self) -> None:
        self._blocks.unpersist()

    def state(self, accounts: DataFrame) -> DataFrame:
        """The state at the start: ``id`` and its numbers, which are all bigint or all double."""
        names = [c for c in accounts.columns if c != "id"]

        def gathered(table: pa.Table) -> pa.Table:
            ids = table["id"].to_numpy()
            order = np.argsort(ids)
            state = np.stack([table[c].to_numpy()[order] for c in names])
            return pa.table([table["part"][:1], [ids[order].tobytes()], [state.tobytes()]], ["part", "ids", "state"])

        return accounts.select(self._part("id").alias("part"), "id", *names).groupBy("part").applyInArrow(gathered, _STATE)

    def rows(self, state: DataFrame, *columns: str) -> DataFrame:
        """The state as a table of ``id`` and its numbers, given as ``name type``."""
        names = ["id", *(c.split()[0] for c in columns)]
        kind = np.int64 if columns[0].endswith("bigint") else np.float64

        def spread(batches):
            for batch in batches:
                for ids, values in zip(batch["ids"], batch["state"], strict=True):
                    ids = np.frombuffer(ids.as_buffer(), np.int64)
                    values = np.frombuffer(values.as_buffer(), kind).reshape(-1, len(ids))
                    yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, values)], names)

        return state.select("ids", "state").mapInArrow(spread, ", ".join(["id bigint", *columns]))

    def _meet(self, state: DataFrame, send: Callable, schema: str) -> DataFrame:
        """Calls ``send`` with each block and the state of its part."""
        states = state.join(F.broadcast(self._sizes), "part").select(
            "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "ids", "state")
        return self._blocks.groupBy("part", "block").cogroup(states.groupBy("part", "block")).applyInArrow(send, schema)

    def pass_on(self, state: DataFrame, given: Callable, updated: Callable) -> DataFrame:
        """One step in which every account sends an amount, times the edge's share, along each of its edges.

        ``given(numbers)`` tells the amounts; ``updated(numbers, received)`` makes the next numbers.
        Both work on arrays: ``numbers`` has a row for each column of the state.
        """
        def send(block: pa.Table, own: pa.Table) -> pa.Table:
            ids, state = own["ids"][0].as_py(), own["state"][0].as_py()
            to, receivers, sums, numbers = [], [], [], []
            if own["block"][0].as_py() == 0:  # the state travels along, so that a step reads it once
                to, receivers, sums, numbers = [own["part"][0].as_py()], [ids], [b""], [state]
            if len(block):
                read = lambda name, kind: np.frombuffer(block[name][0].as_buffer(), kind)
                ids = np.frombuffer(ids, np.int64)
                amounts = given(np.frombuffer(state, np.float64).reshape(-1, len(ids)))
                amounts = amounts[np.searchsorted(ids, read("senders", np.int64))]
                receiver, ends = read("receiver", np.int64), read("ends", np.int64)
                first = np.flatnonzero(np.concatenate(([True], receiver[1:] != receiver[:-1])))
                summed = np.add.reduceat(amounts[read("sender", np.int32)] * read("share", np.float64), first)
                receiver, ends = receiver[first], np.searchsorted(first, ends)
                for part, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                    if b > a:
                        to.append(part)
                        receivers.append(receiver[a:b].tobytes())
                        sums.append(summed[a:b].tobytes())
                        numbers.append(None)
            return pa.table([pa.array(to, pa.int32()), *(pa.array(x, pa.binary()) for x in (receivers, sums, numbers))],
                            ["part", "ids", "sums", "state"])

        def receive(table: pa.Table) -> pa.Table:
            own = table.filter(table["state"].is_valid())
            ids = np.frombuffer(own["ids"][0].as_buffer(), np.int64)
            received = np.zeros(len(ids))
            for receivers, sums in zip(table["ids"], table["sums"], strict=True):
                if sums := sums.as_py():  # each receiver occurs once in a block's sums
                    received[np.searchsorted(ids, np.frombuffer(receivers.as_buffer(), np.int64))] += np.frombuffer(sums, np.float64)
            state = np.frombuffer(own["state"][0].as_buffer(), np.float64).reshape(-1, len(ids))
            return pa.table([own["part"], own["ids"], [np.stack(updated(state, received)).tobytes()]], ["part", "ids", "state"])

        return self._meet(state, send, "part int, ids binary, sums binary, state binary").groupBy("part").applyInArrow(receive, _STATE)

    def vote(self, state: DataFrame) -> DataFrame:
        """One step in which every account takes the label with the most votes, ties to the smallest.

        The share of an edge is the number of votes it gives for its source's label; edges must go both
        ways. Votes for the accounts of a large part are dealt by label, so no task gets all of a popular one's.
        """
        blocks_of = np.array(self.blocks_of)

        def counted(receiver, label, votes):
            """Votes for each receiver and label, in this order."""
            order = np.lexsort((label, receiver))
            receiver, label = receiver[order], label[order]
            first = np.flatnonzero(np.concatenate(([True], (receiver[1:] != receiver[:-1]) | (label[1:] != label[:-1]))))
            return receiver[first], label[first], np.add.reduceat(votes[order], first)

        def send(block: pa.Table, own: pa.Table) -> pa.Table:
            found = []
            if len(block):
                read = lambda name, kind: np.frombuffer(block[name][0].as_buffer(), kind)
                ids, labels = (np.frombuffer(own[c][0].as_buffer(), np.int64) for c in ("ids", "state"))
                label = labels[np.searchsorted(ids, read("senders", np.int64))][read("sender", np.int32)]
                receiver, votes, ends = read("receiver", np.int64), read("share", np.float64), read("ends", np.int64)
                for part, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                    if b > a:
                        sums = counted(receiver[a:b], label[a:b], votes[a:b])
                        deal = sums[1] % blocks_of[part]
                        for k in np.unique(deal) if blocks_of[part] > 1 else [0]:
                            found.append((part, int(k), *(x[deal == k].tobytes() for x in sums)))
            return pa.table([pa.array(x, t) for x, t in zip(
                zip(*found, strict=True) if found else [[]] * 5, [pa.int32(), pa.int32(), *[pa.binary()] * 3], strict=True)],
                ["part", "deal", "ids", "state", "votes"])

        def most(table: pa.Table) -> pa.Table:
            joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
            receiver, label, votes = counted(joined("ids", np.int64), joined("state", np.int64), joined("votes", np.float64))
            order = np.lexsort((label, -votes, receiver))
            order = order[np.concatenate(([True], receiver[order][1:] != receiver[order][:-1]))]
            return pa.table([table["part"][:1], *([x[order].tobytes()] for x in (receiver, label, votes))], ["part", "ids", "state", "votes"])

        schema = "part int, ids binary, state binary, votes binary"
        ballots = self._meet(state, send, "part int, deal int, ids binary, state binary, votes binary")
        best = ballots.groupBy("part", "deal").applyInArrow(most, schema)
        if blocks_of.max() > 1:
            best = best.groupBy("part").applyInArrow(most, schema)
        return best.select("part", "ids", "state")

"""Packing pieces of documents into training sequences of a fixed length.

The plan is made from lengths alone.  How many pieces have each length is a
table of at most ``capacity`` rows, whatever the corpus holds, and a linear
grouping scheme packs that table:

1. Lengths over ``small`` are sorted and cut into groups of equal cardinality,
   and every length counts as the longest of its group.
2. The few sizes that remain are combined into configurations that fill a
   sequence as fully as possible, each used as often as the groups allow.
3. Actual pieces take the places of the rounded ones.
4. Small pieces go, longest first, where they leave the least room.

Spark then numbers the pieces by length and looks each one up in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import staged


@dataclass
class Plan:
    """Places for pieces numbered from 0 in descending order of length.

    Piece ``i`` belongs to the last row whose ``first`` is at most ``i``; it goes
    into sequence ``sequence + i - first`` at ``offset``.
    """

    capacity: int
    n_sequences: int = 0
    rows: list[tuple[int, int, int]] = field(default_factory=list)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, sequence, offset = np.array(sorted(self.rows) or [(0, 0, 0)], dtype=np.int64).T
        return first, sequence, offset


class _Gaps:
    """Runs of equally filled sequences by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int, n: int) -> None:
        if n and room:
            self.runs[room].append((sequence, n))

    def take(self, length: int, n: int) -> tuple[int, int, int] | None:
        """At most ``n`` sequences with the least room that holds ``length``: (room, first sequence, how many)."""
        for room in range(length, len(self.runs)):
            if self.runs[room]:
                sequence, have = self.runs[room].pop()
                self.add(room, sequence + n, max(0, have - n))
                return room, sequence, min(n, have)
        return None


def _groups(lengths: np.ndarray, counts: np.ndarray, n_groups: int) -> dict[int, list[list[int]]]:
    """Rounded size -> its runs [length, first piece, pieces], longest first. ``lengths`` are in descending order."""
    firsts, size = np.cumsum(counts) - counts, max(1, -(-int(counts.sum()) // n_groups))
    groups: dict[int, list[list[int]]] = {}
    room, rounded = 0, 0
    for length, first, n in zip(lengths.tolist(), firsts.tolist(), counts.tolist()):
        while n:
            if not room:  # a new group begins with its longest piece
                room, rounded = size, length
            took = min(n, room)
            groups.setdefault(rounded, []).append([length, first, took])
            first, n, room = first + took, n - took, room - took
    return groups


def _configuration(left: np.ndarray, capacity: int) -> list[int]:
    """Sizes that fill a sequence as fully as a greedy start and the best last pair can, the largest size first."""
    left, room, chosen = left.copy(), capacity, []
    while True:
        sizes = np.flatnonzero(left[: room + 1])
        if not len(sizes):
            return chosen
        if chosen and room <= 2 * sizes[-1]:
            break
        chosen.append(int(sizes[-1]))
        left[sizes[-1]] -= 1
        room -= int(sizes[-1])
    below = np.zeros(room + 1, dtype=np.int64)  # the largest size that fits, or 0
    below[sizes] = sizes
    below = np.maximum.accumulate(below)
    other = below[room - sizes]
    twice = (other == sizes) & (left[sizes] < 2)
    other[twice] = below[sizes[twice] - 1]
    total = sizes + other
    best = int(np.flatnonzero(total == total.max())[-1])  # of equally full pairs, the one that spares small sizes
    return chosen + [int(x) for x in (sizes[best], other[best]) if x]


def plan_packing(lengths: dict[int, int], capacity: int, n_groups: int = 2000, small: int | None = None) -> Plan:
    """A plan for ``lengths`` (length -> number of pieces, lengths from 1 to ``capacity``)."""
    small = capacity // 32 if small is None else small
    plan, gaps = Plan(capacity), _Gaps(capacity)
    order = np.array(sorted(lengths, reverse=True), dtype=np.int64)
    counts = np.array([lengths[x] for x in order.tolist()], dtype=np.int64)
    large = order > small
    groups = _groups(order[large], counts[large], n_groups)
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, runs in groups.items():
        left[size] = sum(r[2] for r in runs)
    while left.any():
        chosen = _configuration(left, capacity)
        sizes, times = np.unique(chosen, return_counts=True)
        n = int((left[sizes] // times).min())
        left[sizes] -= n * times
        while n:  # actual pieces: as many sequences at a time as take one length in every place
            m, seen = n, {}
            for size in chosen:
                seen[size] = seen.get(size, 0) + 1
            for size, k in seen.items():
                have = groups[size][0][2]
                m = min(m, have // k if have >= k else 1)
            offset = 0
            lengths_here = []
            for size in chosen:
                lengths_here.append(groups[size][0][0])
                length, first, have = groups[size][0]
                step = min(m, have)
                plan.rows.append((first, plan.n_sequences, offset))
                groups[size][0] = [length, first + step, have - step]
                if have == step:
                    groups[size].pop(0)
                offset += length
            gaps.add(capacity - offset, plan.n_sequences, m)
            plan.n_sequences += m
            n -= m
    first = int(counts[large].sum())
    for length, n in zip(order[~large].tolist(), counts[~large].tolist()):
        while n:
            found = gaps.take(length, n)
            if found is None:
                new = -(-n * length // capacity)
                gaps.add(capacity, plan.n_sequences, new)
                plan.n_sequences += new
                continue
            room, sequence, took = found
            plan.rows.append((first, sequence, capacity - room))
            gaps.add(room - length, sequence, took)
            first, n = first + took, n - took
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length", n_groups: int = 2000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every piece in one sequence of at most ``capacity`` tokens.

    Offsets have no gap from 0.  Rows whose length is null, under 1 or over
    ``capacity`` can't be placed: their two columns are null.  Pieces of equal
    length are interchangeable, so ties and repeated rows need no order.
    An input column named ``sequence_id`` or ``offset`` is replaced.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")  # dealing by range reads its input twice
    fits = F.col(length_col).between(1, capacity)
    numbered = staged(
        # the random second key splits a length that very many pieces share over several partitions
        pieces.withColumn("_size", F.when(fits, F.col(length_col)).otherwise(0).cast("int"))
        .withColumn("_spread", F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]))
        .repartitionByRange(F.col("_size").desc(), "_spread")
        .sortWithinPartitions(F.col("_size").desc())
        .drop("_spread")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "packing",
    )
    tallies = numbered.groupBy("_part", "_size").count().collect()  # partitions + lengths, as the rows are sorted
    counts, parts = {}, {}
    for part, size, n in tallies:
        parts[part] = parts.get(part, 0) + n
        if size:
            counts[size] = counts.get(size, 0) + n
    starts, seen = {}, 0
    for part in sorted(parts):
        starts[part], seen = seen, seen + parts[part]
    starts_of = np.array([starts.get(p, 0) for p in range(max(parts, default=0) + 1)], dtype=np.int64)
    first, sequence, offset = plan_packing(counts, capacity, n_groups).arrays()

    @F.pandas_udf("sequence_id long, offset long")
    def place(part: pd.Series, row: pd.Series) -> pd.DataFrame:
        number = starts_of[part.to_numpy()] + row.to_numpy()
        at = np.searchsorted(first, number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number - first[at], "offset": offset[at]})

    return (
        numbered.withColumn("_place", place("_part", "_row"))
        .withColumn("sequence_id", F.when(F.col("_size") > 0, F.col("_place.sequence_id")))
        .withColumn("offset", F.when(F.col("_size") > 0, F.col("_place.offset")))
        .drop("_place", "_size", "_part", "_row")
    )

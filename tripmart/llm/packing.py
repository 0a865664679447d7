"""Best-fit packing of token pieces into sequences of fixed capacity.

How many sequences are needed depends only on how many pieces there are of each
length, and there are at most ``capacity`` lengths. So a bin-completion search
on that histogram plans the sequences, and the plan, a few rows per filling, is
joined to the pieces: the search takes the same time for a thousand pieces as for
a billion.

Bin completion fills one sequence at a time around the largest piece left. It
tries the undominated fillings of the remaining room, fullest first, each for as
many sequences as the counts allow and for a single one, and gives a branch up
once its wasted room reaches that of the best packing known, which at first is
the best-fit-decreasing one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.documents import id_and_text
from tripmart.llm.subwords import text_encoder
from tripmart.session import workspace

# Search effort: pieces tried for one sequence, and steps of the search.
LOOKED_AT, BRANCHES = 1000, 5000

# Pieces of one length that one task ranks.
RANKED_TOGETHER = 500_000

Filling = tuple[tuple[int, int], ...]  # (length, how many), longest first
Plan = list[tuple[Filling, int]]  # a filling and the number of sequences that use it


def usage(items: list[int]) -> Filling:
    return tuple(sorted(Counter(items).items(), reverse=True))


def applied(filling: Filling, counts: dict[int, int]) -> int:
    """How many sequences the counts allow with this filling."""
    return min(counts[size] // n for size, n in filling)


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing on the histogram: each sequence takes the longest piece that still fits."""
    left = dict(counts)
    sizes = sorted(left)
    plan: Plan = []
    while sizes:
        items, room, free = [], capacity, dict(left)
        while at := bisect_right(sizes, room):
            while at and not free[sizes[at - 1]]:
                at -= 1
            if not at:
                break
            items.append(sizes[at - 1])
            free[sizes[at - 1]] -= 1
            room -= sizes[at - 1]
        filling = usage(items)
        times = applied(filling, left)
        plan.append((filling, times))
        for size, n in filling:
            left[size] -= n * times
        sizes = [size for size in sizes if left[size]]
    return plan


def fillings(sizes: list[int], free: dict[int, int], room: int, until_full: bool) -> list[tuple[int, Filling]]:
    """Ways to fill ``room`` with free pieces, longest pieces first, with the room each leaves.

    With ``until_full`` the first one that leaves no room is the last.
    """
    found: list[tuple[int, Filling]] = []
    looked = 0

    def extend(taken: Filling, room: int, top: int) -> bool:
        """Adds pieces shorter than sizes[top]; true once the search is over."""
        nonlocal looked
        fits = False
        for at in range(min(top, bisect_right(sizes, room)) - 1, -1, -1):
            size = sizes[at]
            for n in range(min(free[size], room // size), 0, -1):
                fits = True
                looked += 1
                if extend((*taken, (size, n)), room - n * size, at) or (found and looked > LOOKED_AT):
                    return True
        if not fits and not any(size <= room and n < free[size] for size, n in taken):
            found.append((room, taken))
            return until_full and room == 0
        return False

    extend((), room, len(sizes))
    return found


def dominated(taken: Filling, room: int, sizes: list[int], free: dict[int, int]) -> bool:
    """Whether a free piece could take the place of one or two shorter ones.

    The pieces it replaces are then left for later, where they are easier to place.
    """
    used = dict(taken)
    for k, (a, n) in enumerate(taken):
        # Longer than the piece itself, or at least as long as two together.
        for least in {a + 1, *(a + b for b, _ in taken[k + 1 :]), *([2 * a] if n > 1 else [])}:
            most = room + (a if least == a + 1 else least)
            longer = sizes[bisect_right(sizes, least - 1) : bisect_right(sizes, most)]
            if any(free[size] > used.get(size, 0) for size in longer):
                return True
    return False


def completions(left: dict[int, int], capacity: int, spare_short: bool) -> Iterator[tuple[Filling, int]]:
    """Ways to fill sequences around the largest piece left, fullest first, and how many sequences to fill so.

    Every way is offered for as many sequences as the counts allow and then for
    one, which reaches all numbers between. With ``spare_short``, ways that do
    without short pieces come first among equally full ones.
    """
    sizes = sorted(left)
    largest = sizes[-1]
    free = left | {largest: left[largest] - 1}

    def order(filling: tuple[int, Filling]) -> tuple[int, int]:
        room, taken = filling
        return room, -taken[-1][0] if spare_short and taken else 0

    def whole(taken: Filling) -> Filling:
        others = dict(taken)
        return tuple(sorted((others | {largest: others.get(largest, 0) + 1}).items(), reverse=True))

    found = fillings(sizes, free, capacity - largest, until_full=not spare_short)
    first = whole(min(found, key=order)[1])
    yield first, applied(first, left)
    if not spare_short:
        found = fillings(sizes, free, capacity - largest, until_full=False)
    ways = [whole(taken) for room, taken in sorted(found, key=order) if not dominated(taken, room, sizes, free)]
    for way in ways:
        yield way, applied(way, left)
    for way in ways:
        yield way, 1


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces longer than half a sequence never share one. Shorter pieces, left out below
    some length, fill the room beside those that leave enough of it; what remains needs more.
    """
    least = -(-sum(size * n for size, n in counts.items()) // capacity)
    for shortest in (size for size in counts if 2 * size <= capacity):
        long = sum(n for size, n in counts.items() if 2 * size > capacity)
        beside = sum((capacity - size) * n for size, n in counts.items() if capacity < 2 * size <= 2 * (capacity - shortest))
        short = sum(size * n for size, n in counts.items() if shortest <= size and 2 * size <= capacity)
        least = max(least, long + max(0, -(-(short - beside) // capacity)))
    return max(least, sum(n for size, n in counts.items() if 2 * size > capacity))


def complete_bins(counts: dict[int, int], capacity: int) -> Plan:
    """A plan that places every piece, with as few sequences as the search finds.

    The search ends when no packing can be better, or else after ``BRANCHES`` steps in each of two orders.
    """
    counts = {size: n for size, n in counts.items() if n > 0}
    least = fewest_possible(counts, capacity)
    best = best_fit(counts, capacity)
    most = sum(times for _, times in best)
    for spare_short in (False, True):
        reached: dict[int, int] = {}  # fewest sequences used so far for what was left
        steps = 0
        # Each entry: counts left, sequences used, the choice that led here, further choices.
        path = [(counts, 0, None, completions(counts, capacity, spare_short))] if most > least else []
        while path and most > least and steps < BRANCHES:
            left, used, _, choices = path[-1]
            choice = next(choices, None)
            if choice is None:
                path.pop()
                continue
            steps += 1
            filling, times = choice
            rest = left | {size: left[size] - n * times for size, n in filling}
            rest = {size: n for size, n in rest.items() if n}
            total = used + times
            # The room wasted so far shows in how many sequences the rest needs at least.
            if total + -(-sum(size * n for size, n in rest.items()) // capacity) >= most:
                continue
            if not rest:
                best, most = [*(entry[2] for entry in path[1:]), choice], total
                continue
            state = hash(frozenset(rest.items()))
            if reached.get(state, most) > total:
                reached[state] = total
                path.append((rest, total, choice, completions(rest, capacity, spare_short)))
    return best


def plan_rows(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """``length, from_rank, to_rank, per_sequence, first_sequence, first_offset`` of each use of a length."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for size, n in filling:
            rows.append((size, taken[size], taken[size] + n * times, n, sequence, offset))
            taken[size] += n * times
            offset += size * n
        sequence += times
    return rows


def pack(pieces: DataFrame, length_col: str, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Rows of length 1 to ``capacity`` are placed without gaps from offset 0 of
    their sequence. ``pieces`` must read stored rows, since it is read twice.
    Rows whose length is null or outside that range are not placed: both columns
    are null. Which of several rows of one length takes which place is arbitrary.
    """
    spark = pieces.sparkSession
    length = F.col(length_col)
    sized = pieces.where(length.between(1, capacity)).groupBy(length.cast("long")).count()
    histogram = {size: n for size, n in sized.toLocalIterator()}  # at most one row per length
    parts = max(1, -(-max(histogram.values(), default=0) // RANKED_TOGETHER))
    plan = spark.createDataFrame(
        plan_rows(complete_bins(histogram, capacity)),
        "plan_length long, from_rank long, to_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    # Ranks within a length, counted in parts so that no task holds a whole length.
    row = F.struct(*(F.col(c).alias(f"c{k}") for k, c in enumerate(pieces.columns)))
    keyed = pieces.select(
        row.alias("row"), F.coalesce(length.cast("long"), F.lit(-1)).alias("length"), F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)).alias("part")
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("length", "part").orderBy("row")
    ranked = (
        keyed.withColumn("nth", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .select("row", "length", (F.col("nth") + F.col("start")).alias("rank"))
    )
    # The plan has a few rows per length, whatever the number of pieces.
    placed = ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")),
        "left",
    )
    nth = F.col("rank") - F.col("from_rank")
    return placed.select(
        *(F.col(f"row.c{k}").alias(c) for k, c in enumerate(pieces.columns)),
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * F.col("length")).alias("offset"),
    )


def token_pieces(
    docs: DataFrame,
    definition: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts as pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Every text ends in
    ``end_id``, so a null or empty text is one piece of one id. Only longer
    texts are cut; then all pieces but the first are full.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            at, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = encoder.encode(text) + end if text else end
                n = len(own) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    at.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(own[4 * a : 4 * b])
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(at, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def packed_documents(
    docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every piece of every document goes, with the CRC-32 of its ids in place of the ids.

    Rows that repeat, or share an id, are packed once each.
    """
    pieces = token_pieces(docs, definition, capacity, end_id, id_col, text_col)
    path = workspace(docs.sparkSession, "token-pieces")
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), "length", capacity)

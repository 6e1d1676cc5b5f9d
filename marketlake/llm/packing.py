"""Best-fit packing of documents into fixed-length sequences by bin completion.

Only lengths matter for packing, and there are at most as many lengths as a sequence has places. So the
search runs on a count per length, which stays the same size for any corpus. It repeatedly takes the longest
length left and completes its sequence by branch and bound: the best-fit filling is the first incumbent,
fillings that can't waste less are pruned, and a filling without waste ends the search. A filling found once
is used for as many sequences as its lengths allow. Where the plan takes more sequences than the tokens need,
the last ones are planned again together, trying all their fillings that no other dominates.

Spark then numbers the pieces of each length and looks up each piece's sequence and place.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tokens import ID_BYTES, default_tokenizer, document_ids
from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

CAPACITY = 4096
EFFORT = 2000
REVISED = 64
REVISION_EFFORT = 20000


def complete_bin(space: int, lengths: list[int], counts: dict[int, int], effort: int = EFFORT) -> list[int]:
    """Lengths, longest first, that fill ``space`` with the least waste found.

    ``lengths`` is sorted and ``counts`` says how often each may be used. The first filling tried always takes
    the longest length that fits. A branch is pruned when even using all that may still be placed would
    waste as much as the incumbent does. After ``effort`` branches the incumbent is taken.
    """
    best, least, tried = [], space, 0
    used: dict[int, int] = {}
    # Every entry is a choice to make: the space left, the place of the longest length allowed, and how many were chosen.
    stack, chosen = [(space, len(lengths) - 1, 0)], []
    while stack and least and tried < effort:
        left, longest, depth = stack.pop()
        while len(chosen) > depth:
            used[chosen.pop()] -= 1
        at = min(bisect_right(lengths, left) - 1, longest)
        while at >= 0 and used.get(lengths[at], 0) >= counts[lengths[at]]:
            at -= 1
        tried += 1
        if left < least:
            best, least = chosen.copy(), left
        if at < 0:
            continue
        length = lengths[at]
        # Without this length, later lengths are shorter: worth trying only if they could still waste less.
        if at > 0 and (left - lengths[at - 1] < least or left >= 2 * lengths[0]):
            stack.append((left, at - 1, depth))
        chosen.append(length)
        used[length] = used.get(length, 0) + 1
        stack.append((left - length, at, depth + 1))
    return best


def _fillings(space: int, counts: dict[int, int], slack: int, effort: list[int]) -> Iterator[dict[int, int]]:
    """How often each length is used in the fillings that waste at most ``slack``, longest lengths first.

    A filling is dominated, and left out, when a length not used could be added or take a shorter one's place.
    """
    lengths = sorted(length for length, count in counts.items() if count)
    below = [0]
    for length in lengths:
        below.append(below[-1] + length * counts[length])
    stack = [(space, len(lengths), {})]
    while stack and effort[0] > 0:
        effort[0] -= 1
        left, at, uses = stack.pop()
        if left - below[at] > slack:
            continue
        if at == 0 or left < lengths[0]:
            unused = [length for length in lengths if uses.get(length, 0) < counts[length]]
            if not any(0 < longer - length <= left for length in (0, *uses) for longer in unused):
                yield uses
            continue
        length = lengths[at - 1]
        for used in range(min(left // length, counts[length]) + 1):
            stack.append((left - used * length, at - 1, uses | {length: used} if used else uses))


def _pack_into(sequences: int, counts: dict[int, int], capacity: int, effort: list[int]) -> list[dict[int, int]] | None:
    """Fillings that place all pieces in so many sequences, or None if none are found within the effort."""
    slack = sequences * capacity - sum(length * count for length, count in counts.items())
    longest = max((length for length, count in counts.items() if count), default=0)
    if slack < 0 or not longest:
        return None if slack < 0 else []
    others = counts | {longest: counts[longest] - 1}
    for uses in _fillings(capacity - longest, others, slack, effort):
        rest = _pack_into(sequences - 1, {length: count - uses.get(length, 0) for length, count in others.items()}, capacity, effort)
        if rest is not None:
            return [uses | {longest: uses.get(longest, 0) + 1}, *rest]
    return None


def _revise(fillings: list[tuple[dict[int, int], int]], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Save sequences by planning the last 2, 4, 8 and up to ``REVISED`` again; the present plan stays if none is saved."""
    sequences = sum(times for _, times in fillings)
    tokens = sum(length * used * times for uses, times in fillings for length, used in uses.items())
    size = 2
    while (sequences - 1) * capacity >= tokens and size <= REVISED:
        kept, taken, counts = fillings.copy(), 0, {}
        while kept and taken < size:
            uses, times = kept.pop()
            again = min(times, size - taken)
            taken += again
            for length, used in uses.items():
                counts[length] = counts.get(length, 0) + used * again
            if times > again:
                kept.append((uses, times - again))
        found = _pack_into(taken - 1, counts, capacity, [REVISION_EFFORT])
        if found is None:
            size *= 2
        else:
            sequences += len(found) - taken
            fillings = kept + [(uses, 1) for uses in found]
    return fillings


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, ranks, first sequence, pieces per sequence, offset).

    Pieces of a length are numbered from 0. An entry places its ranks in consecutive sequences, the given
    number side by side in each, from the given offset on.
    """
    left = {length: count for length, count in counts.items() if count}
    lengths, ranks, fillings = sorted(left), dict.fromkeys(left, 0), []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        if not left[longest]:
            lengths.pop()
        filling = complete_bin(capacity - longest, lengths, left)
        left[longest] += 1
        if left[longest] == 1:
            insort(lengths, longest)
        uses: dict[int, int] = {}
        for length in [longest, *filling]:
            uses[length] = uses.get(length, 0) + 1
        times = min(left[length] // used for length, used in uses.items())
        fillings.append((uses, times))
        for length, used in uses.items():
            left[length] -= times * used
        lengths = [length for length in lengths if left[length]] if any(not left[length] for length in uses) else lengths

    plan, sequence = [], 0
    for uses, times in _revise(fillings, capacity):
        offset = 0
        for length, used in uses.items():
            plan.append((length, ranks[length], times * used, sequence, used, offset))
            ranks[length] += times * used
            offset += length * used
        sequence += times
    return plan


def _pieces(docs: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"], document_ids(texts, tokenizer)):
                for piece, start in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[start : start + capacity * ID_BYTES]
                    rows.append((doc_id.as_py(), piece, start // ID_BYTES, len(part) // ID_BYTES, crc32(part)))
            columns = zip(*rows) if rows else ([],) * 5
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.record_batch({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return docs.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def _place(ranked: DataFrame, plan: list[tuple[int, int, int, int, int, int]]) -> DataFrame:
    """Look up each piece's sequence and offset. The plan's size is bounded by the capacity, not by the data."""
    table = np.array(sorted(plan), np.int64).reshape(-1, 6)
    keys = (table[:, 0] << 48) + table[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[name].to_numpy() for name in ("length", "rank"))
            entry = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            step = rank - entry[:, 1]
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = pa.array(entry[:, 3] + step // entry[:, 4])
            columns["offset"] = pa.array(entry[:, 5] + step % entry[:, 4] * length)
            yield pa.record_batch(columns)

    return ranked.mapInArrow(
        look_up, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and the end id. Only documents longer than ``capacity`` are cut, into full
    pieces and a last one that may be shorter. A null text is empty and still has its end id. Pieces fill a
    sequence from 0 without gaps.
    """
    ensure_shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = checkpointed(_pieces(texts, capacity, tokenizer or default_tokenizer()).withColumn("part", F.spark_partition_id()))

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("rows"))
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("rows").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("place", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
    return _place(ranked.withColumn("rank", F.col("first") + F.col("place")).drop("part", "place", "first"), plan_sequences(counts, capacity))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))

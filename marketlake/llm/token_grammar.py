"""Token ids in compressed shards: Re-Pair grammars with random access.

A shard is a run of documents in id order. Its ids are compressed by replacing frequent adjacent pairs with
new symbols, again and again; a rule gives the two symbols that a new one stands for. Every round finds the
frequent pairs of the whole shard and replaces all that don't overlap. Pairs never reach across two
documents. Stored with each rule is how many ids it expands to, so any range of ids is decoded without
decoding what is before it.

Shards are rows of a Parquet table, which any storage that Spark writes to can hold, and which Spark commits
only when a task has succeeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tokens import default_tokenizer, document_ids
from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import new_run_dir, table_path

SHARD_IDS = 1_000_000
ROUNDS = 6
FEWEST = 8
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS

SHARD = pa.schema(
    [
        ("part", pa.int64()),
        ("shard", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("first_rule", pa.int64()),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
        ("symbol_bytes", pa.int64()),
        ("symbols", pa.binary()),
    ]
)
SHARD_DDL = (
    "part long, shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule long, "
    "rules binary, rule_lengths binary, symbol_bytes long, symbols binary"
)


def _frequent_pairs(symbols: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most frequent pairs, and for each place the number of its pair from 0.

    All pairs are counted in hashed slots. Of each of the fullest slots, one pair is taken if it is frequent
    itself; only the places in those slots are looked at again.
    """
    slots = symbols[:-1] * np.uint32(0x9E3779B1)
    slots ^= symbols[1:] * np.uint32(0x85EBCA77)
    slots >>= np.uint32(32 - SLOT_BITS)
    slots[last[last < len(slots)]] = SLOTS
    counts = np.bincount(slots, minlength=SLOTS + 1)[:SLOTS]
    chosen = np.flatnonzero(counts >= FEWEST)
    if len(chosen) > most:
        chosen = chosen[np.argpartition(-counts[chosen], most)[:most]]
    numbers = np.full(SLOTS + 1, -1, np.int32)
    numbers[chosen] = np.arange(len(chosen))
    found = numbers[slots]
    places = np.flatnonzero(found >= 0)
    found = found[places]
    pairs = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
    stands = np.zeros(len(chosen), np.uint64)
    stands[found] = pairs
    same = pairs == stands[found]
    frequent = np.bincount(found[same], minlength=len(chosen)) >= FEWEST
    same &= frequent[found]
    renumbered = np.cumsum(frequent) - 1
    return places[same], renumbered[found[same]]


def _apart(places: np.ndarray) -> np.ndarray:
    """Mask of every other place in each run of neighbouring places, so that no two pairs overlap."""
    if not len(places):
        return np.zeros(0, bool)
    order = np.arange(len(places))
    starts = np.concatenate(([True], np.diff(places) != 1))
    return (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """First rule symbol, rules (two symbols each) and the compressed symbols.

    ``ends`` holds the place after the last id of each document. Symbols stay within 16 bits where the ids do
    and leave room for at least a thousand rules.
    """
    first = int(ids.max(initial=0)) + 1
    room = 2**16 - first if first <= 2**16 - 1000 else 2**16
    symbols, last, rules, made = ids.astype(np.uint32), ends - 1, [], 0
    for left in range(ROUNDS, 0, -1):
        if len(symbols) < 2:
            break
        places, numbers = _frequent_pairs(symbols, last, (room - made) // left)
        if not len(places):
            break
        rule = np.zeros((numbers.max() + 1, 2), np.uint32)
        rule[numbers, 0], rule[numbers, 1] = symbols[places], symbols[places + 1]
        apart = _apart(places)
        places = places[apart]
        symbols[places] = first + made + numbers[apart]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, last = symbols[keep], last - np.searchsorted(places, last)
        rules.append(rule)
        made += len(rule)
    return first, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), symbols


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for. Every step replaces each symbol of a rule by the rule's two symbols."""
    while (ruled := symbols >= first).any():
        starts = np.flatnonzero(ruled)
        pairs = rules[symbols[starts] - first]
        symbols = np.repeat(symbols, 1 + ruled)
        starts += np.arange(len(starts))
        symbols[starts], symbols[starts + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def rule_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to. Rules only use ids and earlier rules, so lengths settle from the first ones on."""
    lengths, within = np.full(len(rules), 2, np.uint32), rules >= first
    while True:
        parts = np.ones(rules.shape, np.uint32)
        parts[within] = lengths[rules[within] - first]
        if (parts.sum(1) == lengths).all():
            return lengths
        lengths = parts.sum(1, dtype=np.uint32)


class ShardReader:
    """Decodes any range of a shard's ids."""

    def __init__(self, row: dict):
        self.first = row["first_rule"]
        lengths = np.frombuffer(row["rule_lengths"], np.uint32).astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}").astype(np.int64)
        self.table_starts = np.concatenate(([0], np.cumsum(lengths)))
        rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
        self.table = expand(np.arange(self.first, self.first + len(rules), dtype=np.uint32), self.first, rules)
        rule = self.symbols - self.first
        self.lengths = np.where(rule >= 0, lengths[np.maximum(rule, 0)] if len(lengths) else 1, 1)
        self.stops = np.cumsum(self.lengths)

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` of the shard, as little-endian unsigned 32-bit integers."""
        low, high = np.searchsorted(self.stops, [start, start + length - 1], side="right")
        symbols, lengths = self.symbols[low : high + 1], self.lengths[low : high + 1]
        begins = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        symbols = np.repeat(symbols, lengths)
        ids, ruled = symbols.astype("<u4"), symbols >= self.first
        ids[ruled] = self.table[self.table_starts[symbols[ruled] - self.first] + within[ruled]]
        skip = start - (self.stops[low] - self.lengths[low])
        return ids[skip : skip + length]


def _shard_row(part: int, shard: int, docs: list[tuple[int, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(packed for _, packed in docs), "<u4")
    sizes = np.array([len(packed) // 4 for _, packed in docs])
    first, rules, symbols = compress(ids, np.cumsum(sizes))
    width = 2 if first + len(rules) <= 2**16 else 4
    values = (
        part, shard, len(ids), [doc_id for doc_id, _ in docs], sizes.tolist(), first,
        rules.tobytes(), rule_lengths(first, rules).tobytes(), width, symbols.astype(f"<u{width}").tobytes(),
    )
    return pa.record_batch([pa.array([value], field.type) for value, field in zip(values, SHARD)], schema=SHARD)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, end each with the end id, and write them in ascending id order.

    Documents without an id come first; rows with the same id are ordered by text. A document is never split,
    so a shard holds at least one and otherwise about a million ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"], document_ids(texts, tokenizer)):
                held.append((doc_id.as_py(), ids))
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    yield _shard_row(part, shard, held)
                    shard, held, size = shard + 1, [], 0
        if held:
            yield _shard_row(part, shard, held)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_DDL).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from written shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Shards are summed within their part first, so that
    only one row per part is ordered in a single task.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at, starts, sums = ShardReader(row).read(0, row["n_tokens"]), 0, [], []
                for size in row["doc_tokens"]:
                    starts.append(row["start"] + at)
                    sums.append(crc32(ids[at : at + size]))
                    at += size
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    shards = spark.read.parquet(path)
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(across), F.lit(0)).alias("part_start"))
    places = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("in_part"))
    places = places.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("start"))
    return shards.join(places, ["part", "shard"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards in the shared folder and read them back."""
    ensure_shared_dir(spark)
    path = new_run_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer or default_tokenizer())
    return read_token_shards(spark, path)

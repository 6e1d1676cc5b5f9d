"""Merkle manifest of a data set: one digest for all rows, and for each row a proof that leads from it to that digest.

Rows form one tree for each value of a column, such as their source, and the roots of these trees form a last tree.
A node is the digest of up to ``FANOUT`` consecutive ones below it.

Aligned blocks of rows are hashed inside tasks. Above them, blocks work as in a butterfly network. In each round,
``FANOUT`` blocks with the same place in neighbouring subtrees swap the roots of these subtrees. Each of them then
hashes the parent by itself, though others do the same. So every block gathers its own upper proof on the way up,
nothing is passed down again, and no group ever holds more than ``FANOUT`` rows, however many rows a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

FANOUT = 16
BLOCK_LEVELS = 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values as text, each with its length before it so that no two rows spell the same; null is ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, from the lowest level up and from left to right."""
    return F.array_join(F.flatten(F.transform(proof, lambda step: F.array(step["before"], step["after"]))), "")


def _climb(nodes: DataFrame, group: list[str], members: Column, place: Column, climbs: Column) -> DataFrame:
    """Replace each ``node`` by its parent where the tree goes on, and add the siblings to its ``proof``.

    ``members`` gives the children that a group shares, each of them once, and ``place`` a row's own among them.
    """
    run = F.collect_list(members).over(Window.partitionBy(*group).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    nodes = nodes.withColumn("run", run).withColumn("place", place.cast("int"))
    step = F.struct(
        F.array_join(F.slice("run", F.lit(1), F.col("place")), "").alias("before"),
        F.array_join(F.slice("run", F.col("place") + 2, F.lit(FANOUT)), "").alias("after"),
    )
    return nodes.select(
        *(name for name in nodes.columns if name not in ("node", "proof", "run", "place")),
        F.when(climbs, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
        F.when(climbs, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("node")).alias("node"),
    )


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 by ``key`` and leaf, and add the tree's ``total``.

    Ranges of keys are numbered side by side and moved up by what is before them, so a large tree is never in one task.
    """
    stored = checkpointed(leaves.withColumn("at", F.monotonically_increasing_id()))
    order = ["key", "leaf", "at"]
    spread = checkpointed(stored.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    counts = spread.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    by_tree = Window.partitionBy("tree")
    firsts = counts.select(
        "tree",
        "part",
        F.coalesce(F.sum("rows").over(by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"),
        F.sum("rows").over(by_tree).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return spread.withColumn("within", within).join(firsts, ["tree", "part"]).select(
        "tree", "key", "leaf", "row", "total", (F.col("first") + F.col("within")).alias("rank")
    )


def _hash_blocks(ranked: DataFrame) -> DataFrame:
    """Climb the lowest levels, where a block's rows are together; ``node`` is then the root of the row's block."""
    nodes = ranked.withColumn("block", F.floor(F.col("rank") / FANOUT**BLOCK_LEVELS)).repartition("tree", "block")
    nodes = nodes.withColumn("node", F.col("leaf")).withColumn("proof", F.array().cast("array<struct<before string, after string>>"))
    for level in range(BLOCK_LEVELS):
        width = FANOUT**level
        nodes = nodes.withColumn("run_number", F.floor(F.col("rank") / (width * FANOUT)))
        child = F.when(F.col("rank") % width == 0, F.col("node"))
        nodes = _climb(nodes, ["tree", "block", "run_number"], child, F.floor(F.col("rank") / width) % FANOUT, F.col("total") > width)
    return nodes.drop("run_number")


def _exchange(blocks: DataFrame) -> DataFrame:
    """Give every block the root of its tree and the proof from the block to it, in butterfly rounds.

    In the last subtree of a level, some places have no block; its last block stands in for them.
    """
    blocks = checkpointed(blocks.withColumn("blocks", F.ceil(F.col("total") / FANOUT**BLOCK_LEVELS)))
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    blocks = blocks.withColumn("rank", F.col("block")).withColumn("proof", F.array().cast("array<struct<before string, after string>>"))
    while width < most:
        lane = F.col("block") % width
        family = F.floor(F.col("block") / (width * FANOUT))
        stands_in = (F.col("block") == F.col("blocks") - 1) & (family * width * FANOUT + width < F.col("blocks"))
        blocks = blocks.withColumn("family", family).withColumn(
            "lane", F.explode(F.when(stands_in, F.sequence(lane, F.lit(width - 1).cast("long"))).otherwise(F.array(lane)))
        )
        place = F.floor(F.col("block") / width) % FANOUT
        blocks = _climb(blocks, ["tree", "family", "lane"], F.col("node"), place, F.col("blocks") > width)
        blocks = blocks.where(F.col("lane") == lane).drop("family", "lane")
        width *= FANOUT
    return checkpointed(blocks.select("tree", "block", F.col("node").alias("root"), F.col("proof").alias("upper")))


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with the proofs inside their blocks, and the blocks with their roots and upper proofs."""
    rows = _hash_blocks(_ranked(leaves))
    return rows, _exchange(rows.where(F.col("rank") % FANOUT**BLOCK_LEVELS == 0).select("tree", "block", "total", "node"))


def merkle_manifest(rows: DataFrame, tree: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their digest in the column ``leaf``.

    Each value of the column ``tree`` has a tree of its own, also null. Its leaves are in the order of ``key``, nulls
    first, and rows with the same key in the order of their leaves. Trees are in the order of their values' bytes, null
    first. A tree with one row has that row's leaf as its root. Repeated rows are leaves like others.

    ``proof`` lists for each level what stands ``before`` and ``after`` the row's node in the text that is hashed.
    Added columns replace those with the same names.
    """
    ensure_shared_dir(rows.sparkSession)
    name = F.struct(F.col(tree).isNotNull().alias("known"), F.coalesce(F.col(tree).cast("string"), F.lit("")).alias("name"))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct(*rows.columns).alias("row"))
    proved, blocks = _prove(leaves)

    subroots = blocks.where("block = 0").select(F.col("tree").alias("key"), F.col("root").alias("leaf"))
    tops, top_blocks = _prove(subroots.withColumns({"tree": F.lit(0), "row": F.lit(0)}))
    tops = tops.join(top_blocks, ["tree", "block"]).select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), "root", F.concat("proof", "upper").alias("top")
    )
    uppers = blocks.drop("root").join(tops, "tree").select("tree", "block", "subroot", "root", F.concat("upper", "top").alias("upper"))
    kept = [F.col("row")[column].alias(column) for column in rows.columns if column not in ("subroot", "root", "proof")]
    return proved.join(uppers, ["tree", "block"]).select(*kept, "subroot", "root", F.concat("proof", "upper").alias("proof"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by source, tested on a fifth of them with the capitals of their texts made small.

    Each row tells whether its text, changed or not, still leads to the root.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", CAPITALS, CAPITALS.lower())
    leaves = docs.select(
        "doc_id",
        "source",
        row_digest(*others, F.col("text")).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*others, changed)).alias("tampered"),
    )
    folded = fold_proof(F.coalesce("tampered", "leaf"), F.col("proof"))
    manifest = merkle_manifest(leaves, "source", "doc_id", "leaf").withColumn("folded_root", folded)
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""Benchmark decontamination: size-partitioned MinHash containment search for short items inside long documents.

The signature of a long document says little about a short item in it. So only items have sketches, and documents are
asked for their entries. A sketch holds the smallest of an item's shingles, in an order that is the same for all items:
by how many documents have a shingle, then by hash. Shingles that many items or documents share thus hardly get in.

Items are partitioned by size, which tells how long their sketches are and how many entries a document must have. An
item of n shingles, contained by at least the threshold t, lacks at most n - ceil(t * n) of them there. Sketches are
longer than this, so no item is overlooked. The pairs found are then confirmed on whole shingle sets.

One pass over the documents finds which of the items' shingles each one has. All later steps read only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_hashes(text: Column, width: int) -> Column:
    """A hash for every run of ``width`` words of a text; fewer words make one run, no words none."""

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - width, F.lit(0)))
        hashes = F.transform(starts, lambda at: F.xxhash64(*(F.get(found, at + place) for place in range(width))))
        return F.when(F.size(found) == 0, F.array().cast("array<long>")).otherwise(hashes)

    # A lambda over a list of one binds the words, so the text is split once and not for every run.
    return F.get(F.transform(F.array(words(text)), runs), F.lit(0))


def _texts(table: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    text = F.col(text_col)
    return table.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), shingle_hashes(text, width).alias("shingles"))


def _sketches(tests: DataFrame, entries: DataFrame, threshold: float) -> DataFrame:
    """The sketch of each ``item``, a row for each ``shingle``, and the ``fewest`` of them that a document must have.

    A partition holds items of up to twice the size. Its sketches have one entry more than its largest item may lack.
    """

    def lacking(size: Column) -> Column:
        return size - F.ceil(size * F.lit(threshold) - F.lit(1e-9))

    common = entries.groupBy("shingle").agg(F.count("*").alias("docs"))
    ordered = tests.select("item", F.explode("item_set").alias("shingle")).join(common, "shingle", "left")
    ordered = ordered.groupBy("item").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("docs", F.lit(0)).alias("docs"), "shingle"))).alias("ordered"))
    size = F.size("ordered")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    length = F.least(lacking(largest) + 1, size).cast("int")
    return checkpointed(
        ordered.select("item", (length - lacking(size)).alias("fewest"), F.explode(F.slice("ordered", F.lit(1), length)).alias("entry")).select(
            "item", "fewest", "entry.shingle"
        )
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that contain test items: ``doc_id``, ``item_id``, ``shared``, ``item_shingles``, ``containment``, ``text_hash``.

    An item is contained when at least ``threshold`` of its distinct ``width``-word shingles occur in the
    document, wherever they stand. An item or document with fewer words is one shingle of all its words. Null
    and wordless texts contain nothing and are contained in nothing. Different texts with the
    same id are judged apart; repeated rows are reported once.
    """
    ensure_shared_dir(docs.sparkSession)
    tests = _texts(items, item_id_col, item_text_col, width).where(F.size("shingles") > 0).dropDuplicates(["id", "version"])
    tests = tests.select(F.col("id").alias("item_id"), F.array_distinct("shingles").alias("item_set"))
    tests = checkpointed(tests.withColumn("item", F.monotonically_increasing_id()))
    wanted = checkpointed(tests.select(F.explode("item_set").alias("shingle")).distinct())

    present = _texts(docs, id_col, text_col, width).select("id", "version", F.explode("shingles").alias("shingle")).join(wanted, "shingle")
    present = present.groupBy("id", "version").agg(F.collect_set("shingle").alias("present"))
    present = checkpointed(present.withColumn("doc", F.monotonically_increasing_id()))
    entries = present.select("doc", F.explode("present").alias("shingle"))

    pairs = entries.join(_sketches(tests, entries, threshold), "shingle").groupBy("doc", "item").agg(F.count("*").alias("hits"), F.first("fewest").alias("fewest"))
    return (
        pairs.where("hits >= fewest")
        .join(present, "doc")
        .join(tests, "item")
        .withColumn("shared", F.size(F.array_intersect("item_set", "present")))
        .withColumn("containment", F.col("shared") / F.size("item_set"))
        .where(F.col("containment") >= threshold - 1e-9)
        .groupBy(F.col("id").alias("doc_id"), "item_id", F.col("version").alias("text_hash"))
        .agg(F.max(F.struct("containment", "shared", F.size("item_set").alias("size"))).alias("best"))
        .select("doc_id", "item_id", "best.shared", F.col("best.size").alias("item_shingles"), "best.containment", "text_hash")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    found = find_leaks(docs, items, id_col=id_col, **options)
    leaked = found.select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(options.get("text_col", "text")).alias("version"))
    return rows.join(leaked, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("version") == F.col("text_hash")), "left_anti").select("row.*")

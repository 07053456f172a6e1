"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass scatters records into buckets that fit in memory, by a seeded hash. The second
permutes each bucket with Fisher-Yates (Spark's ``shuffle``). The permutations are drawn on row
numbers, in a table that seed and buckets alone decide, so the same files and seed give the same order on any cluster. The buckets in a row are then a
random order of the whole corpus, which is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, saved

N_SHARDS = 40
#: Bytes of text that one task permutes in memory.
BUCKET_BYTES = 16 << 20
#: Permutations that one task draws.
DRAWN_BUCKETS = 100
#: Buckets whose offsets (24 bytes each) are sent to every task; with more, the join shuffles.
BROADCAST_BUCKETS = 1_000_000


def shuffle_into_shards(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of ``docs`` with their place in ``n_shards`` shuffled shards.

    ``docs`` has ``text``. Returns ``record`` (a struct of all input columns), ``shard`` (from 0) and
    ``slot`` (from 0, without gaps). Shards differ by one row at most; with fewer rows than
    shards, some stay empty.

    A row's bucket depends on its place in the input, not on its values, so nulls and repeated
    rows spread like others. The input must list its rows in a fixed order, as files do.
    The permuted records are stored before they are counted. An empty table gives no rows.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 16
    total = docs.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record")
    rows = docs.select(record, F.monotonically_increasing_id().alias("row"))
    scattered = rows.select(F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(n_buckets)).alias("bucket"), "row", "record")
    buckets = scattered.repartition("bucket").sortWithinPartitions("bucket", "row").groupBy("bucket").agg(F.collect_list("record").alias("held"))
    largest = scattered.groupBy("bucket").count().agg(F.max("count")).first()[0] or 1
    drawn = spark.range(0, n_buckets, 1, -(-n_buckets // DRAWN_BUCKETS)).select(
        F.col("id").alias("bucket"), F.shuffle(F.sequence(F.lit(1), F.lit(largest)), F.lit(seed)).alias("order"))
    # what is left of a random order is one as well; no bucket holds more than the largest, unless the input changed meanwhile
    order = F.concat(F.filter("order", lambda i: i <= F.size("held")), F.filter(F.sequence(F.lit(1), F.size("held")), lambda i: i > largest))
    permuted = buckets.join(drawn, "bucket").select("bucket", F.transform(order, lambda i: F.get("held", i - 1)).alias("records"))
    # no bucket is empty; "outer" only keeps the planner from permuting twice to find that out
    placed = saved(permuted.select("bucket", F.posexplode_outer("records").alias("at", "record")), "shuffled-records")

    counts = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counts.select("bucket", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "bucket-offsets")
    n_rows = max(1, before.agg(F.sum("n")).first()[0] or 0)
    if n_buckets <= BROADCAST_BUCKETS:
        before = F.broadcast(before)
    place = placed.join(before, "bucket").select("record", (F.col("before") + F.col("at")).alias("place"))
    sharded = place.select("record", "place", F.expr(f"place * {n_shards} div {n_rows}").alias("shard"))
    first = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return sharded.select("record", F.col("shard").cast("int"), (F.col("place") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``slot`` and ``record`` to ``path`` with a folder for each shard, its files in the order of the slots.

    Records stay structs, so their columns may have any names. Without rows no shard has a folder.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "slot", "record").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 40 shuffled shards, with a checksum of its text."""
    sharded = shuffle_into_shards(read(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("record.text", F.lit(""))
    return sharded.select(
        "record.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

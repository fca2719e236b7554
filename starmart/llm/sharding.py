"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hashed id begins with its *prefix* of *depth* bits. Only a bucket above the
byte limit is split, on the next bit, so the other shards are unaffected as the corpus grows. The directory
is a regular table, and everything here runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starmart.llm.corpus import broadcast_if_small, read_table, text_or_empty
from starmart.operators.ordering import with_running_totals
from starmart.operators.rows import union_by_name
from starmart.operators.totals import sum_of
from starmart.scratch import materialize, new_scratch_path

SHARD_BYTES = 16 << 20
HASH_BITS = 60

# Number of hash bits covered by each splitting pass and each directory page.
_PAGE_BITS = 10


def key_hash() -> Column:
    """Hash ``doc_id`` to the ``HASH_BITS`` bits that determine its shard. All null ids have the same hash."""
    return shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 64 - HASH_BITS)


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the non-empty buckets as ``depth``, ``prefix``, ``n_documents``, ``n_bytes`` and ``largest``.

    A document's size is the UTF-8 byte length of its text, or 0 if the text is null. A bucket only exceeds the limit
    if all its documents have the same hash, in which case it cannot be split further.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    pending = materialize(
        docs.select(key_hash().alias("hash"), _text_size_bytes().alias("n_bytes"))
    )
    pages = []
    for last_depth in range(_PAGE_BITS, HASH_BITS + 1, _PAGE_BITS):
        buckets = materialize(_build_page_buckets(pending, last_depth, max_bytes))
        pages.append(buckets.filter(~col("splits")).drop("splits"))
        oversized = buckets.filter(col("splits") & (col("depth") == last_depth)).select(
            "prefix"
        )
        if oversized.isEmpty():
            break
        pending = pending.join(
            broadcast_if_small(oversized),
            _hash_prefix(last_depth) == col("prefix"),
            "left_semi",
        )
    return union_by_name(*pages)


def assign_shards(
    docs: DataFrame, directory: DataFrame, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a ``shard`` column to the documents: an ``s`` followed by the bits of the bucket's prefix.

    ``directory`` must be built from the same documents and limit. Rows with the same id, including null, share a
    shard; if they exceed the limit they spill into overflow shards, whose names have a suffix. A shard only exceeds
    the limit if a single text does. An existing ``shard`` column is replaced.
    """
    return _locate_shards(docs, directory, max_bytes).select("row.*", "shard")


def write_shards(
    docs: DataFrame, location: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``shards`` and the buckets under ``directory``, and read the rows back.

    Each task writes the shards of an equally wide hash range, which roughly balances the bytes per task. Neither
    output path may already exist. Empty input produces no shards.
    """
    spark = docs.sparkSession
    directory = build_shard_directory(docs, max_bytes)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = expr(
        f"int((floor(position * {n_partitions}) + nvl(overflow, 0)) % {n_partitions})"
    )
    sharded = (
        _locate_shards(docs, directory, max_bytes)
        .repartitionById(n_partitions, partition_id)
        .select("row.*", "shard")
    )
    sharded.write.partitionBy("shard").parquet(f"{location}/shards")
    directory.withColumn("shard", _shard_name()).write.parquet(f"{location}/directory")
    return spark.read.schema(sharded.schema).parquet(f"{location}/shards")


def _locate_shards(docs: DataFrame, directory: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``row`` with its ``shard``, its bucket's start ``position`` in [0, 1), and any ``overflow`` index."""
    rows = docs.drop("shard").select(
        key_hash().alias("hash"),
        _text_size_bytes().alias("size"),
        struct("*").alias("row"),
    )
    has_overflow = (col("n_bytes") > max_bytes) & (col("n_documents") > 1)
    # A row that starts within this many bytes of its shard's first row also ends within the limit.
    stride = when(has_overflow, greatest(max_bytes - col("largest") + 1, lit(1)))
    entry = struct(
        _shard_name().alias("shard"),
        stride.alias("stride"),
        expr("prefix / pow(2, depth) as position"),
    )
    assigned = _join_bucket_entries(
        rows, directory.select("depth", "prefix", entry.alias("entry"))
    ).select("row", "size", "entry.*")

    parts = [
        assigned.filter(col("stride").isNull()).withColumn(
            "overflow", lit(None).cast("long")
        )
    ]
    if not directory.filter(has_overflow).isEmpty():
        overflow_rows = assigned.filter(col("stride").isNotNull())
        with_offsets = with_running_totals(
            overflow_rows, ["shard"], [desc("size")], end=sum_of("size")
        )
        parts.append(
            with_offsets.withColumn("overflow", expr("(end - size) div stride")).drop(
                "end"
            )
        )
    return union_by_name(*parts).withColumn(
        "shard", concat_ws("-", "shard", "overflow")
    )


def _text_size_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _shard_name() -> Column:
    return concat(lit("s"), lpad(F.bin("prefix"), col("depth"), "0"))


def _build_page_buckets(rows: DataFrame, last_depth: int, max_bytes: int) -> DataFrame:
    """Build the buckets for one page's range of depths, flagging in ``splits`` those that must be split further.

    Apart from the root, a bucket is only included if its parent splits.
    """
    first_depth = 0 if last_depth == _PAGE_BITS else last_depth - _PAGE_BITS + 1
    aggregates = [
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = {
        "n_documents": lit(1),
        "largest": col("n_bytes"),
        "lowest": col("hash"),
        "highest": col("hash"),
    }
    buckets = (
        rows.withColumns(row_stats)
        .groupBy(_hash_prefix(last_depth).alias("cell"))
        .agg(*aggregates)
        .withColumn("depth", explode(sequence(lit(first_depth), lit(last_depth))))
        .groupBy(
            "depth", expr(f"shiftright(cell, {last_depth} - depth)").alias("prefix")
        )
        .agg(*aggregates)
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(siblings),
        F.min("lowest").over(siblings),
        F.max("highest").over(siblings),
    )
    return (
        buckets.withColumn("reached", parent_splits | (col("depth") == 0))
        .filter("reached")
        .withColumn(
            "splits", should_split(col("n_bytes"), col("lowest"), col("highest"))
        )
        .drop("reached", "lowest", "highest")
    )


def _join_bucket_entries(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join each row to the directory ``entry`` of its bucket.

    A page is indexed by as many bits as its deepest bucket has, and a shallower bucket fills several slots.
    Paging prevents a few very deep buckets from growing the whole directory exponentially.
    """
    page = greatest(ceil(col("depth") / _PAGE_BITS), lit(1))
    joined = rows.withColumn("entry", lit(None).cast(buckets.schema["entry"].dataType))
    for page_number, max_depth in sorted(
        buckets.groupBy(page).agg(F.max("depth")).collect()
    ):
        suffix_bits = f"{max_depth} - depth"
        bucket_slots = expr(
            f"sequence(shiftleft(prefix, {suffix_bits}), shiftleft(prefix + 1, {suffix_bits}) - 1)"
        )
        slots = buckets.filter(page == page_number).select(
            explode(bucket_slots).alias("slot"), col("entry").alias("found")
        )
        joined = (
            joined.join(
                broadcast_if_small(slots),
                _hash_prefix(max_depth) == col("slot"),
                "left",
            )
            .withColumn("entry", coalesce("entry", "found"))
            .drop("slot", "found")
        )
    return joined


def document_shards(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus in shards of at most 16 MiB of text, and read back each document's shard and size."""
    sharded = write_shards(
        read_table(spark, corpus_dir, "documents"),
        output_dir or new_scratch_path(spark, "sharded"),
    )
    return sharded.select("doc_id", "shard", _text_size_bytes().alias("n_bytes"))

"""Structured Streaming ingestion of review and label feeds.

Feeds arrive as Parquet files in a folder, in table order. Each stream keeps its
progress in a checkpoint folder, so a restarted query resumes at the first unfinished
micro-batch. Micro-batch writes go to a folder named by source and batch id and are
written in overwrite mode: when a batch is replayed after a failure it replaces its own
earlier partial output, so no row is written twice.

- Review ingest: clean, prefix and remap (static duplicate mapping), drop incomplete
  rows, keep the first arrival per review id on the state store (earliest in its batch
  by table order; ids seen in earlier batches are ignored). The state holds only ids and the
  place of their first row, on disk (RocksDB); the rows are read again from the batch's files.
- Distinct review counts: a streaming ``dropDuplicates`` on (restaurant, review) pairs
  (state store), then per-batch count increments; the running count is their sum.
- Labels: stored as they arrive, then matched with reviews by a join of both streams. Whichever comes
  first waits in the state, so new reviews never make stored labels be read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.functions.dates import DEFAULT_AS_OF
from feedlink.operators.relational import drop_incomplete, drop_referenced, remap_key, union_all
from feedlink.plans import cleaning as C
from feedlink.plans import integration as I
from feedlink.plans.model import RestaurantModel
from feedlink.session import scratch_dir
from feedlink.sources.files import path_exists
from feedlink.sources.tables import FEED_RANK, ORD, RAW_SCHEMAS, file_order, parquet_order

SOURCES = {"A": "a_reviews", "B": "b_reviews"}
LABEL_SOURCES = {"A": "a_sentiment", "B": "b_sentiment"}
LABEL_COLUMNS = ["feedback_label_id", "label", "rating_label", "rating_id"]
LABEL_SCHEMA = "feedback_label_id bigint, label string, rating_label double, rating_id string"


def read_stream(spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed folder (or a single file) as a stream with its declared schema and ``_ord``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[feed])
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single-file feed is given as a glob matching just that file: a plain file
        # path would be taken as the partition base path, which must be a folder.
        path = path[:-1] + "[" + path[-1] + "]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    return df.select(*[F.col(c) for c in RAW_SCHEMAS[feed].fieldNames()], parquet_order(FEED_RANK[feed]))


def read_arrived(spark: SparkSession, path: str, feed: str, files: list[str]) -> DataFrame:
    """The rows of the given ``files`` (as named in ``_ord``) of a feed folder; the others aren't opened."""
    df = spark.read.schema(RAW_SCHEMAS[feed]).parquet(path).where(file_order().isin(files))
    return df.select(*RAW_SCHEMAS[feed].fieldNames(), parquet_order(FEED_RANK[feed]))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so it may outgrow an executor's memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def prepared_reviews(raw: DataFrame, source: str, mapping: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw review rows → Review rows (prefixed ids, linked B restaurants remapped)."""
    if source == "A":
        return I.primary_reviews(C.clean_primary_reviews(raw, as_of))
    prefixed = I.secondary_reviews(C.clean_secondary_reviews(raw))
    return remap_key(prefixed, "restaurant_id", mapping, "secondary_id", "primary_id")


@dataclass
class StreamFolders:
    """Where a streaming deployment keeps its tables and checkpoints."""
    root: str

    @property
    def review(self) -> str:
        return f"{self.root}/Review"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/_arrivals"

    @property
    def counts(self) -> str:
        return f"{self.root}/review_count_increments"

    @property
    def labels(self) -> str:
        return f"{self.root}/labels"

    @property
    def accepted(self) -> str:
        return f"{self.root}/labels_accepted"

    @property
    def accepted_table(self) -> str:
        return f"{self.root}/Feedback_label"

    @property
    def rejected_table(self) -> str:
        return f"{self.root}/rejected_feedback_label"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _batch_dir(base: str, source: str, batch_id: int) -> str:
    return f"{base}/source={source}/batch={batch_id}"


def first_arrivals(reviews: DataFrame) -> DataFrame:
    """Streaming keep-first per review id on the state store (JVM, no Python).

    ``current_timestamp()`` is the micro-batch's time in a stream (restored on replay).
    Per id the state keeps ``min(struct(batch time, table order))``, the place of the earliest
    row of the earliest batch, and the latest batch time that touched the id. The
    update-mode output holds every id touched by the batch; an id is new exactly when
    its first batch time equals its latest, so each review is new once and later copies
    (exact or edited) are ignored."""
    stamped = reviews.select("rating_id", ORD, F.current_timestamp().alias("_at"))
    agg = stamped.groupBy("rating_id").agg(F.min(F.struct("_at", ORD)).alias("_first"), F.max("_at").alias("_last"))
    return agg.select("rating_id", F.col("_first")[ORD].alias(ORD), (F.col("_first._at") == F.col("_last")).alias("_new"))


def ingest_reviews(spark: SparkSession, source_path: str, source: str, mapping: DataFrame,
                   folders: StreamFolders, files_per_batch: int | None = None,
                   as_of: str = DEFAULT_AS_OF) -> None:
    """Run the review stream of one platform until its available input is consumed.

    Files must stay in ``source_path`` until their batch is written."""
    feed = SOURCES[source]
    raw = read_stream(spark, source_path, feed, files_per_batch)
    firsts = first_arrivals(drop_incomplete(prepared_reviews(raw, source, mapping, as_of)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrivals = _batch_dir(folders.arrivals, source, batch_id)
        batch.where("_new").select("rating_id", ORD).write.mode("overwrite").parquet(arrivals)
        new = spark.read.parquet(arrivals)
        files = [row["file"] for row in new.select(F.col(ORD)["file"].alias("file")).distinct().collect()]  # of this batch
        rows = prepared_reviews(read_arrived(spark, source_path, feed, files), source, mapping, as_of)
        out = _batch_dir(folders.review, source, batch_id)
        rows.join(new, ["rating_id", ORD], "left_semi").select(*I.REVIEW_COLUMNS).write.mode("overwrite").parquet(out)

    with state_on_disk(spark):
        query = (firsts.writeStream.foreachBatch(write_batch).outputMode("update")
                 .option("checkpointLocation", folders.checkpoint(f"review_{source}"))
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def count_reviews(spark: SparkSession, source_path: str, source: str, mapping: DataFrame,
                  folders: StreamFolders, files_per_batch: int | None = None) -> None:
    """Distinct reviews per restaurant: state-store dedupe, then per-batch increments."""
    feed = SOURCES[source]
    pairs = (prepared_reviews(read_stream(spark, source_path, feed, files_per_batch), source, mapping)
             .select("restaurant_id", "rating_id").where(F.col("restaurant_id").isNotNull())
             .dropDuplicates(["restaurant_id", "rating_id"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        inc = batch.groupBy("restaurant_id").agg(F.count(F.lit(1)).cast("long").alias("reviews"))
        inc.write.mode("overwrite").parquet(_batch_dir(folders.counts, source, batch_id))

    query = (pairs.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", folders.checkpoint(f"counts_{source}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def store_labels(spark: SparkSession, source_path: str, source: str, folders: StreamFolders,
                 files_per_batch: int | None = None) -> None:
    """Store newly arrived labels of one platform under prefixed review ids."""
    prefix = I.R.PRIMARY_REVIEW_PREFIX if source == "A" else I.R.SECONDARY_REVIEW_PREFIX
    labels = read_stream(spark, source_path, LABEL_SOURCES[source], files_per_batch).select(
        F.col("feedback_id").alias("feedback_label_id"), F.col("category").alias("label"),
        F.col("re_rating").alias("rating_label"), F.concat(F.lit(prefix), F.col("rating_id").cast("string")).alias("rating_id"))
    query = (labels.writeStream.format("parquet").option("path", f"{folders.labels}/{source}")
             .option("checkpointLocation", folders.checkpoint(f"labels_{source}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def accept_labels(spark: SparkSession, source: str, folders: StreamFolders) -> None:
    """Match labels and reviews of one platform that have arrived since the last call, and all that waited."""
    labels, reviews = f"{folders.labels}/{source}", f"{folders.review}/source={source}"
    if not (path_exists(spark, labels) and path_exists(spark, reviews)):
        return
    # A review batch that was replayed has new files with the same ids.
    ids = spark.readStream.schema("rating_id string").parquet(f"{reviews}/*").dropDuplicates(["rating_id"])
    accepted = spark.readStream.schema(LABEL_SCHEMA).parquet(labels).join(ids, "rating_id").select(*LABEL_COLUMNS)
    with state_on_disk(spark):
        query = (accepted.writeStream.format("parquet").option("path", f"{folders.accepted}/{source}")
                 .option("checkpointLocation", folders.checkpoint(f"accepted_{source}"))
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def review_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(folders.review).select(*I.REVIEW_COLUMNS)


def review_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    inc = spark.read.parquet(folders.counts)
    return inc.groupBy("restaurant_id").agg(F.sum("reviews").cast("long").alias("reviews"))


def write_label_tables(spark: SparkSession, folders: StreamFolders) -> None:
    """Write the accepted and the rejected labels as of now, each to its own table.

    A label is accepted once its review has arrived, however late."""
    for source in LABEL_SOURCES:
        accept_labels(spark, source, folders)

    def stored(path: str) -> DataFrame:
        parts = [spark.read.schema(LABEL_SCHEMA).parquet(f"{path}/{source}") for source in LABEL_SOURCES
                 if path_exists(spark, f"{path}/{source}")]
        return union_all([spark.createDataFrame([], LABEL_SCHEMA), *parts])

    stored(folders.accepted).write.mode("overwrite").parquet(folders.accepted_table)
    accepted = spark.read.parquet(folders.accepted_table)
    drop_referenced(stored(folders.labels), accepted, "rating_id").write.mode("overwrite").parquet(folders.rejected_table)


def label_split(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Every label row with ``accepted``, from the two written tables."""
    write_label_tables(spark, folders)
    return (spark.read.parquet(folders.accepted_table).withColumn("accepted", F.lit(True))
            .unionByName(spark.read.parquet(folders.rejected_table).withColumn("accepted", F.lit(False))))


# ---- queries over a feed folder ---------------------------------------------------------
def _static_mapping(spark: SparkSession, root: str) -> DataFrame:
    return RestaurantModel.from_feeds(spark, root).mapping


def _feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}.parquet"


def stream_review_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    folders = StreamFolders(scratch_dir(spark, "stream_reviews"))
    mapping = _static_mapping(spark, root)
    for source, feed in SOURCES.items():
        ingest_reviews(spark, _feed_path(root, feed), source, mapping, folders)
    return review_table(spark, folders)


def stream_restaurant_review_counts_query(spark: SparkSession, root: str) -> DataFrame:
    folders = StreamFolders(scratch_dir(spark, "stream_counts"))
    mapping = _static_mapping(spark, root)
    for source, feed in SOURCES.items():
        count_reviews(spark, _feed_path(root, feed), source, mapping, folders)
    return review_counts(spark, folders)


def stream_feedback_label_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Labels stream first (their reviews not yet ingested), then reviews arrive; labels
    whose review arrives late end accepted."""
    folders = StreamFolders(scratch_dir(spark, "stream_labels"))
    mapping = _static_mapping(spark, root)
    for source, feed in LABEL_SOURCES.items():
        store_labels(spark, _feed_path(root, feed), source, folders)
    for source, feed in SOURCES.items():
        ingest_reviews(spark, _feed_path(root, feed), source, mapping, folders)
    return label_split(spark, folders)


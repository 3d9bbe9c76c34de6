"""Building blocks of the feed jobs: first deliveries, the arrivals table, running totals.

The feed is delivered at least once and in any order: an ``arrival_id`` may
arrive again, and its first delivery (smallest ``received_at``) may land after a
later one.  :func:`first_deliveries` keeps each id's first delivery as a built-in
streaming aggregation.  :func:`write_arrivals` upserts what a micro-batch changed
into a table of one folder per batch, and :func:`changes` turns it into signed
rows (+1 for the new first delivery, -1 for the one it replaces), from which
:func:`add_to_totals` keeps any additive figure exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import lines as L
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators.parse import with_parsed
from yearcast.plans.workspace import delete_folder, finished_folders, path_exists
from yearcast.sources.feed import ARRIVAL_SCHEMA


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the application chose a provider.

    The first-delivery state holds one entry per arrival id ever seen; RocksDB
    keeps it off the executor heap and checkpoints it incrementally.  A
    provider named in the application's configuration is left alone, and a
    restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.sparkContext.getConf().contains(STATE_STORE_KEY):
        return
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(STATE_STORE_KEY, "") or ""):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """First delivery so far of every id whose first delivery changed in a micro-batch (update mode).

    The state keeps times and a digest of the body for each id, not the body itself; ``file`` tells which file of
    this micro-batch holds it (:func:`with_bodies`).  Of deliveries with equal ``received_at`` the one of smallest
    ``sent_at``, then digest, counts, so the result doesn't depend on how the feed is cut into
    batches.  Redeliveries that change nothing give no row.  ``replaces`` tells
    whether an earlier batch knew the id already.  Batches are told apart by their
    start time, which the checkpoint records and a replayed batch reuses.
    """
    now = F.current_timestamp()
    delivery = F.struct("received_at", "sent_at", F.xxhash64("body").alias("digest"), now.alias("landed"), _file().alias("file"))
    best = (stream.select("arrival_id", delivery.alias("delivery"), now.alias("landed"))
            .groupBy("arrival_id")
            .agg(F.min("delivery").alias("first"), F.min("landed").alias("since"), F.max("landed").alias("until")))
    return best.where(F.col("first.landed") == now).select(
        "arrival_id", "first.sent_at", "first.received_at", "first.digest", "first.file",
        (F.col("since") != F.col("until")).alias("replaces"))


FIRSTS_SCHEMA = "arrival_id bigint, sent_at timestamp, received_at timestamp, digest bigint, file bigint, replaces boolean"


def _file() -> F.Column:
    return F.xxhash64("_metadata.file_path")


def with_bodies(firsts: DataFrame, source: str) -> DataFrame:
    """A micro-batch of :func:`first_deliveries` with the bodies, read from the files at ``source`` that brought them.

    Deliveries and bodies meet in one aggregation, which also drops repeats of a delivery within its files.
    """
    files = [r["file"] for r in firsts.select("file").distinct().collect()]
    feed = firsts.sparkSession.read.schema(ARRIVAL_SCHEMA).parquet(source)
    if len(files) <= 10_000:  # Spark then opens these files only
        feed = feed.where(_file().isin(files))
    key = ["arrival_id", "sent_at", "received_at", "digest"]
    landed = feed.select("arrival_id", "sent_at", "received_at", F.xxhash64("body").alias("digest"), "body", F.lit(None).cast("boolean").alias("replaces"))
    wanted = firsts.select(*key, F.lit(None).cast("string").alias("body"), "replaces")
    both = landed.unionByName(wanted).groupBy(*key).agg(F.max("body").alias("body"), F.max("replaces").alias("replaces"))
    return both.where("replaces IS NOT NULL").select("arrival_id", "sent_at", "received_at", "body", "replaces")


ARRIVALS_SCHEMA = ("arrival_id bigint, sent_at timestamp, received_at timestamp, body string, replaces boolean, "
                   "valid boolean, reason string, year int, features array<double>, batch bigint")


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch in a table that a feed job writes."""
    return f"{path}/batch={batch_id:012d}"


def write_arrivals(batch: DataFrame, batch_id: int, path: str, width: int = DEFAULT_WIDTH) -> None:
    """Parse a micro-batch of first deliveries with their bodies and write it; a replayed batch rewrites its own folder."""
    tag_bodies(batch, width).write.mode("overwrite").parquet(batch_folder(path, batch_id))


def current_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The arrivals table: one row per ``arrival_id``, as of the latest batch.

    Only ids that were replaced are grouped; every other row is read as it is.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARRIVALS_SCHEMA)
    rows = spark.read.schema(ARRIVALS_SCHEMA).parquet(path)
    latest = (rows.where("replaces").groupBy(F.col("arrival_id").alias("replaced_id"))
              .agg(F.max("batch").alias("replaced_in")))
    return (rows.join(latest, rows["arrival_id"].eqNullSafe(latest["replaced_id"]), "left")
            .where(F.col("replaced_in").isNull() | (F.col("batch") == F.col("replaced_in")))
            .drop("replaced_id", "replaced_in"))


def changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` changed in the arrivals table: new rows with ``sign`` 1, replaced ones with -1."""
    new = spark.read.schema(ARRIVALS_SCHEMA).parquet(path).where(F.col("batch") == batch_id)
    added = new.withColumn("sign", F.lit(1))
    replacing = new.where("replaces").select(F.col("arrival_id").alias("replacing_id"))
    if batch_id == 0 or replacing.isEmpty():
        return added
    # Ids and batch numbers alone tell which batches hold the replaced rows; only those are read in full.
    before = spark.read.schema(ARRIVALS_SCHEMA).parquet(path).where(F.col("batch") < batch_id)
    last = (before.join(replacing, before["arrival_id"].eqNullSafe(replacing["replacing_id"]), "left_semi")
            .groupBy(F.col("arrival_id").alias("replaced_id")).agg(F.max("batch").alias("last_batch")))
    touched = [r["last_batch"] for r in last.select("last_batch").distinct().collect()]
    old = before.where(F.col("batch").isin(touched))
    gone = old.join(last, old["arrival_id"].eqNullSafe(last["replaced_id"]) & (F.col("batch") == F.col("last_batch")), "left_semi")
    return added.unionByName(gone.withColumn("sign", F.lit(-1)))


def add_to_totals(path: str, keys: list[str]):
    """A function ``(delta, batch_id)`` that adds ``delta``'s measures per key to the running totals at ``path``.

    Each batch writes the totals of the batch before it plus its own, so a replay
    writes the same again.  Of the totals written by this run only the last two
    are kept.
    """
    written = []

    def add(delta: DataFrame, batch_id: int) -> DataFrame:
        spark = delta.sparkSession
        rows = delta
        if batch_id > 0:
            rows = spark.read.schema(delta.schema).parquet(batch_folder(path, batch_id - 1)).unionByName(delta)
        measures = [F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in delta.columns if c not in keys]
        folder = batch_folder(path, batch_id)
        rows.groupBy(*keys).agg(*measures).write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > 2:
            delete_folder(spark, written.pop(0))
        return spark.read.schema(delta.schema).parquet(folder)

    return add


def latest_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The running totals after the last finished batch (empty before the first)."""
    finished = finished_folders(spark, path)
    return spark.read.schema(schema).parquet(finished[-1]) if finished else spark.createDataFrame([], schema)


def tag_bodies(arrivals: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``valid``, ``reason``, ``year`` and ``features`` parsed from ``body`` (parsed once)."""
    cols = [F.col(c) for c in arrivals.columns]
    p = with_parsed(arrivals, cols, "body", width)
    b = F.col("body")
    return p.select(
        *cols,
        F.col("valid"),
        F.when(~F.col("valid"), L.invalid_reason(b, width)).alias("reason"),
        F.when(F.col("valid"), F.col("year")).alias("year"),
        F.when(F.col("valid"), F.col("features")).alias("features"),
    )


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

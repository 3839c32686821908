"""Streaming versions of the staging jobs.

Staging load batches land as Parquet files in a *landing folder*, one or more files per
load, in arrival (``loaded_at``) order. ``read_staging_stream`` reads that folder with the
staging schema. A micro-batch takes all files that wait, up to ``max_files_per_trigger``, so a
backlog of many loads costs few micro-batches. No result depends on how loads fall into them.

Progress is kept in each query's checkpoint folder. Restarting a query with the same
checkpoint resumes after the last committed micro-batch: a batch that was running when the
query stopped is processed again, and every sink here is idempotent under that replay
(complete-mode results replace a table version; merges and per-batch writes give the same
table when repeated).

A repeated delivery may arrive at any later time, so every distinct sale record is remembered.
``dedup_stream``, ``daily_revenue_stream`` and ``summary_stream`` keep the records in a table and
compare a micro-batch with those of its sale ids in one pass (see ``_append_new_records``).
Streaming state is small: a row per landed file in ``summary_stream``, a row per load in
``load_monitor_stream``. It is kept in RocksDB, on the executors' disks. ``state_partitions``
sizes it to the cluster when a query first starts; it has no effect on streams without state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators import checks
from tillroll.operators.summary import GROUP_KEYS, finish_measures, sales_measures
from tillroll.sources import storage

#: Files that one micro-batch takes at most.
FILES_AT_ONCE = 500

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # counting the state's rows would read each key again before it is written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: A distinct sale record and when it first arrived.
RECORDS = T.StructType(schemas.SALES.fields + [T.StructField("first_loaded_at", T.TimestampType())])


def read_staging_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Staging rows as they land in ``landing``, with the declared staging schema."""
    return schemas.conform(_landing_stream(spark, landing, max_files_per_trigger), schemas.STAGING)


def _landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """The landing folder's rows as stored, with the files' metadata at hand."""
    reader = spark.readStream.schema(schemas.STAGING).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(
    spark: SparkSession, writer, checkpoint: str, available_now: bool, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its state in RocksDB, in ``state_partitions`` partitions if given.

    A stateful query takes both from the session's settings when it first starts and keeps
    them in its checkpoint, so they are set only while the query starts and then restored; a
    restart reads them back from the checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = dict(STATE_STORE)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _append_new_records(batch: DataFrame, epoch_id: int, records: str) -> DataFrame:
    """Append the distinct records that no earlier micro-batch had to the table ``records``, with
    their earliest ``loaded_at``; returns them as stored.

    Copies share their sale_id, so only the earlier records of the id buckets in the micro-batch
    are read. Each bucket of a micro-batch is a partition of the table, which a replay replaces.
    """
    from tillroll.plans.merge import id_bucket

    spark = batch.sparkSession
    bucket = F.coalesce(id_bucket(F.col("sale_id")), F.lit(-1))
    rows = batch.select(*schemas.SALE_COLUMNS, F.col("loaded_at").alias("first_loaded_at"), F.lit(True).alias("_new"))
    earlier = _record_folders(spark, records, lambda epoch: epoch < epoch_id)
    if earlier:
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        known = _read_records(spark, [folder for b, folder in earlier if b in touched])
        rows = rows.unionByName(known.withColumn("_new", F.lit(False)))
    rows = rows.withColumn("_bucket", bucket).repartition("_bucket").groupBy("_bucket", *schemas.SALE_COLUMNS)
    new = rows.agg(F.min("first_loaded_at").alias("first_loaded_at"), F.min("_new").alias("_new")).filter("_new")
    part = F.concat_ws("_", F.lit(epoch_id), "_bucket").alias("batch")
    storage.replace_partitions(new.select(*RECORDS.fieldNames(), part), records, "batch")
    return _read_records(spark, [folder for _, folder in _record_folders(spark, records, lambda epoch: epoch == epoch_id)])


def _record_folders(spark: SparkSession, records: str, wanted) -> list[tuple[int, str]]:
    """(id bucket, folder) of the partitions whose micro-batch is ``wanted``."""
    parts = [(*n.removeprefix("batch=").split("_"), folder) for n, folder in storage.current_folders(spark, records).items()]
    return [(int(b), folder) for epoch, b, folder in parts if wanted(int(epoch))]


def _read_records(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(RECORDS).parquet(*folders) if folders else spark.createDataFrame([], RECORDS)


def _add_to_totals(figures: DataFrame, epoch_id: int, table: str, keys: list[str], measures: list[Column]) -> DataFrame:
    """Combine a micro-batch's ``figures`` with the totals that the one before it left; returns the
    new totals as stored.

    Two tables beside ``table`` hold the totals in turn, so a replay finds the earlier ones unchanged.
    """
    spark = figures.sparkSession
    if epoch_id > 0:
        figures = figures.unionByName(storage.read_table(spark, f"{table}_turns/{(epoch_id - 1) % 2}"))
    turn = f"{table}_turns/{epoch_id % 2}"
    storage.replace_table(figures.groupBy(*keys).agg(*measures), turn)
    return storage.read_table(spark, turn)


def summary_stream(
    spark: SparkSession,
    landing: str,
    summary_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_AT_ONCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the per product and region summary of distinct sale records current.

    A delivery equal in the seven sale columns to an earlier one adds nothing. The state counts
    the rows of each landed file. A micro-batch reads the files that it adds there, adds their
    new records to the running count, sum and count of amounts, and replaces the summary
    table's version. Tables beside ``summary_table`` hold the records and the running figures.

    Sales are read in ``spark`` itself: the stream's own session has the few partitions of the
    state and doesn't adapt them to the number of sales.
    """

    def add(files: DataFrame, epoch_id: int) -> None:
        arrived = F.col("_metadata.file_path").isin([r.file for r in files.collect()])
        landed = spark.read.schema(schemas.STAGING).parquet(landing).filter(arrived)
        new = _append_new_records(schemas.conform(landed, schemas.STAGING), epoch_id, f"{summary_table}_records")
        figures = new.groupBy(*GROUP_KEYS).agg(*sales_measures())
        sums = [F.sum(name).alias(name) for name in figures.columns if name not in GROUP_KEYS]
        totals = _add_to_totals(figures, epoch_id, summary_table, GROUP_KEYS, sums)
        storage.replace_table(finish_measures(totals, GROUP_KEYS), summary_table, schemas.SUMMARY)

    stream = _landing_stream(spark, landing, max_files_per_trigger)
    files = stream.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))
    writer = files.writeStream.outputMode("update").foreachBatch(add)
    return _start(spark, writer, checkpoint, available_now, state_partitions)


def dedup_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_AT_ONCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct sale record once, on its first arrival, to the table ``output``."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        _append_new_records(batch, epoch_id, output)

    writer = read_staging_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(append)
    return _start(spark, writer, checkpoint, available_now)


def daily_revenue_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_AT_ONCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Revenue per sale date of distinct records, updated in place when late rows arrive.

    A micro-batch adds its new records to the figures that the one before it left. Tables beside
    ``table`` hold the records and these figures.
    """

    def add(batch: DataFrame, epoch_id: int) -> None:
        figures = _append_new_records(batch, epoch_id, f"{table}_records").select(
            "sale_date",
            F.lit(1).cast("long").alias("n_sales"),
            F.col("sale_amount").cast("long").alias("revenue"),
            F.col("first_loaded_at").alias("last_loaded_at"),
        )
        measures = [
            F.sum("n_sales").alias("n_sales"), F.sum("revenue").alias("revenue"), F.max("last_loaded_at").alias("last_loaded_at")
        ]
        storage.replace_table(_add_to_totals(figures, epoch_id, table, ["sale_date"], measures), table)

    writer = read_staging_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(add)
    return _start(spark, writer, checkpoint, available_now)


def load_monitor_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_AT_ONCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Defect counts per load batch (rows sharing one ``loaded_at``), emitted as batches land.

    The state holds one row per load batch; after each micro-batch the table of all batches
    seen so far is replaced.
    """
    stream = read_staging_stream(spark, landing, max_files_per_trigger)
    grouped = stream.groupBy("loaded_at").agg(*checks.load_monitor_counts())
    writer = grouped.writeStream.outputMode("complete").foreachBatch(lambda batch, _: storage.replace_table(batch, table))
    return _start(spark, writer, checkpoint, available_now, state_partitions)


def upsert_stream(
    spark: SparkSession,
    landing: str,
    current_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_AT_ONCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merge arriving loads into the current-state sales table by sale_id, later ones winning.

    Each micro-batch rewrites only the sale-id buckets it touches (see
    ``tillroll.plans.merge``). Two different rows for one sale_id in one load fail the
    micro-batch and stop the query. Merging is idempotent, so a replayed micro-batch leaves
    the same table.
    """
    from tillroll.plans.merge import upsert_batches

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_batches(batch.sparkSession, batch, current_table)

    stream = read_staging_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch)
    return _start(spark, writer, checkpoint, available_now)


def read_current_sales(spark: SparkSession, current_table: str) -> DataFrame:
    """The current-state sales table written by ``upsert_stream``."""
    from tillroll.plans.merge import read_current as read_buckets

    return read_buckets(spark, current_table)


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The latest committed version written by a streaming job's table sink."""
    return storage.read_table(spark, table, schema)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    """Records appended by ``dedup_stream`` (committed micro-batches only)."""
    return _read_records(spark, list(storage.current_folders(spark, output).values()))

"""Table storage: atomically replaced tables, the dated history, and JDBC tables.

Replaced tables (clean sales, the summary, a rewritten history) are kept as versions:
each write goes to a new ``v-<time>-<id>`` folder under the table folder and becomes the
current table only when its ``_COMMITTED`` file is written after Spark's job commit. That file
names the columns' types and all folders that make up the table from then on: the new one, and for
a write that replaces only some partitions also the folders of earlier versions that hold the others.
Readers take the newest committed version, so they see the previous complete table while
a write runs or after one fails, and never a mix. Old versions stay until an operator removes
those that ``unused_versions`` lists.

The history is such a table too, partitioned by ``insert_date`` and ``publish_id``, the name of
the publication that wrote a row. Appending adds files to the current version, and repeating a
publication replaces only its own folder. Whatever removes other rows writes a new version, so
a stop at any point leaves every row of other publications in place. The history is small (one
row per product, region and week), so a new version costs little. One job writes it at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v-"


class _Fs:
    """Hadoop FileSystem calls through the session's JVM, so paths may be HDFS or object stores."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p if p is not None else self.path))

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path)]

    def write_text(self, p, text: str) -> None:
        """Write a small file that appears whole: it gets its name only when it is complete."""
        part = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_part-{uuid.uuid4().hex}")
        out = self.fs.create(part, True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        self.fs.rename(part, p)

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self, p) -> None:
        self.fs.delete(p, True)


class TableWriteRefused(RuntimeError):
    """Raised when a job refuses to write because its input failed a check."""

    def __init__(self, message: str, rows=()):
        super().__init__(message + ("" if not rows else ": " + "; ".join(str(r) for r in rows)))
        self.rows = list(rows)


def _version_names(spark: SparkSession, table: str) -> list[str]:
    return sorted((n for n in _Fs(spark, table).children() if n.startswith(VERSION_PREFIX)), reverse=True)


def _commit_record(spark: SparkSession, table: str, version: str) -> dict | None:
    """``folders`` and ``schema`` that a version's commit names, or None if it was never committed."""
    fs = _Fs(spark, f"{table.rstrip('/')}/{version}")
    marker = fs.child(COMMIT_MARKER)
    return json.loads(fs.read_text(marker)) if fs.exists(marker) else None


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folder names of a replaced table, oldest first."""
    return [n for n in reversed(_version_names(spark, table)) if _commit_record(spark, table, n) is not None]


def _current_record(spark: SparkSession, table: str) -> dict | None:
    """The newest commit. Reads one record, however many versions there are."""
    records = (_commit_record(spark, table, v) for v in _version_names(spark, table))
    return next((r for r in records if r is not None), None)


def current_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folders that make up the table now, by the partition they hold ("" for a whole table)."""
    record = _current_record(spark, table)
    return {part: f"{table.rstrip('/')}/{folder}" for part, folder in record["folders"].items()} if record else {}


def current_schema(spark: SparkSession, table: str) -> T.StructType:
    """The types that the table's columns are stored with."""
    return T.StructType.fromJson(_current_record(spark, table)["schema"])


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of a table that is always replaced as a whole."""
    return current_folders(spark, table).get("")


def unused_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders that the current table no longer needs, and those of stopped writes.

    Don't remove them while a job reads or writes the table.
    """
    needed = {f.removeprefix(f"{table.rstrip('/')}/").split("/")[0] for f in current_folders(spark, table).values()}
    return [f"{table.rstrip('/')}/{n}" for n in reversed(_version_names(spark, table)) if n not in needed]


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The current committed version of a replaced table."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    df = spark.read.schema(current_schema(spark, table)).parquet(path)
    return schemas.conform(df, schema) if schema is not None else df


def _write_version(df: DataFrame, table: str, partition_by: list[str] | None) -> str:
    """Write ``df`` to a new version folder, not yet committed; returns its name."""
    spark = df.sparkSession
    name = f"{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{table.rstrip('/')}/{name}"
    fs = _Fs(spark, path)
    try:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    except BaseException:
        if fs.exists():
            fs.delete(fs.path)
        raise
    return name


def _commit(df: DataFrame, table: str, version: str, folders: dict[str, str]) -> None:
    fs = _Fs(df.sparkSession, f"{table.rstrip('/')}/{version}")
    fs.write_text(fs.child(COMMIT_MARKER), json.dumps({"folders": folders, "schema": df.schema.jsonValue()}))


def replace_table(
    df: DataFrame, table: str, schema: T.StructType | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as the new current version of ``table``; returns the version path.

    ``partition_by`` lays the version out in partition folders. If the write fails, the
    partial folder this call created is removed and the previous version stays current.
    """
    df = schemas.conform(df, schema) if schema is not None else df
    version = _write_version(df, table, partition_by)
    _commit(df, table, version, {"": version})
    return f"{table.rstrip('/')}/{version}"


def replace_partitions(df: DataFrame, table: str, partition_by: str) -> None:
    """Make the partitions that ``df`` has rows for hold exactly these; the others keep theirs."""
    spark = df.sparkSession
    root = table.rstrip("/")
    before = {part: folder.removeprefix(f"{root}/") for part, folder in current_folders(spark, table).items()}
    version = _write_version(df, table, [partition_by])
    written = [n for n in _Fs(spark, f"{root}/{version}").children() if n.startswith(f"{partition_by}=")]
    _commit(df, table, version, before | {n: f"{version}/{n}" for n in written})


def publish_to_catalog(spark: SparkSession, table: str, name: str) -> str:
    """Make catalog table ``name`` read the current committed version of ``table``.

    The first call registers an external Parquet table at that version; later calls move
    it with ``ALTER TABLE ... SET LOCATION``, a metadata change, so catalog readers switch
    from one complete version to the next. Returns the version path.
    """
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return path


def empty_table(spark: SparkSession, table: str, schema: T.StructType) -> str:
    """Make ``table`` an empty table with ``schema`` (a new empty version)."""
    return replace_table(spark.createDataFrame([], schema), table)


# --- the dated history -------------------------------------------------------------------

HISTORY_STORED = T.StructType(schemas.HISTORY.fields + [T.StructField("publish_id", T.StringType())])


#: The same with 64-bit counts and sums, for histories that ``widen_history`` has been run on.
WIDE_HISTORY_STORED = T.StructType(
    [T.StructField(f.name, T.LongType()) if f.dataType == T.IntegerType() else f for f in HISTORY_STORED.fields]
)

HISTORY_PARTITIONS = ["insert_date", "publish_id"]


def _stored_columns(df: DataFrame, publish_id, types: T.StructType = HISTORY_STORED) -> DataFrame:
    rows = df.withColumn("publish_id", publish_id)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types.fields])


def ensure_history(spark: SparkSession, history: str) -> str:
    """The current version of the history at ``history``, an empty one if nothing is there yet."""
    return current_version(spark, history) or replace_table(
        spark.createDataFrame([], HISTORY_STORED), history, partition_by=HISTORY_PARTITIONS
    )


def read_history_store(spark: SparkSession, history: str, with_publish_id: bool = False) -> DataFrame:
    """All stored history rows. A filter on ``insert_date`` prunes partitions."""
    path = current_version(spark, history)
    if path is None:
        raise FileNotFoundError(f"no history at {history}")
    df = spark.read.schema(current_schema(spark, history)).parquet(path)
    cols = schemas.HISTORY_COLUMNS + (["publish_id"] if with_publish_id else [])
    return df.select(cols)


def append_history(snapshot: DataFrame, history: str, publish_id: str | None = None) -> str:
    """Append a snapshot; every earlier row stays, earlier snapshots of the same date too."""
    path = ensure_history(snapshot.sparkSession, history)
    publish_id = publish_id or f"publish-{uuid.uuid4().hex}"
    types = current_schema(snapshot.sparkSession, history)
    _stored_columns(snapshot, F.lit(publish_id), types).write.mode("append").partitionBy(*HISTORY_PARTITIONS).parquet(path)
    return publish_id


def widen_history(spark: SparkSession, history: str) -> None:
    """Store counts and sums in 64 bits from now on; a history that does so already stays as it is.

    Rows keep their values and their publications.
    """
    ensure_history(spark, history)
    if current_schema(spark, history)["count_sales"].dataType != T.LongType():
        rows = read_history_store(spark, history, with_publish_id=True)
        replace_table(_stored_columns(rows, F.col("publish_id"), WIDE_HISTORY_STORED), history, partition_by=HISTORY_PARTITIONS)


def import_history(spark: SparkSession, source: DataFrame, history: str, publish_id: str = "imported") -> None:
    """Append existing history rows (any layout) into the partitioned history."""
    append_history(source, history, publish_id)


def replace_history_dates(snapshot: DataFrame, history: str, publish_id: str = "replace") -> None:
    """Make the snapshot's dates hold exactly the snapshot's rows; other dates keep theirs."""
    spark = snapshot.sparkSession
    ensure_history(spark, history)
    types = current_schema(spark, history)
    rows = _stored_columns(snapshot, F.lit(publish_id), types)
    dates = rows.select("insert_date").distinct()
    others = read_history_store(spark, history, with_publish_id=True).join(dates, "insert_date", "left_anti")
    replace_table(others.unionByName(rows), history, partition_by=HISTORY_PARTITIONS)


def publish_once(snapshot: DataFrame, history: str, run_date: dt.date, publish_id: str) -> None:
    """Store the snapshot for ``run_date`` exactly once per ``publish_id``.

    Only rows that this publication wrote in an earlier (perhaps stopped) attempt are replaced.
    Spark deletes their folder before it moves the new one into place; after a stop between
    the two, a rerun writes it again.
    """
    path = ensure_history(snapshot.sparkSession, history)
    types = current_schema(snapshot.sparkSession, history)
    rows = _stored_columns(snapshot.withColumn("insert_date", F.lit(run_date)), F.lit(publish_id), types)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HISTORY_PARTITIONS)
        .parquet(path)
    )


def dedup_history_store(spark: SparkSession, history: str) -> list:
    """Store each date's exact repeated rows once; returns the dates that had any.

    Rows that differ in any column, such as differing reruns, all stay. Each kept row keeps the
    smallest publish_id among its copies. Running it again finds nothing to do.
    """
    stored = read_history_store(spark, history, with_publish_id=True)
    copies = stored.groupBy(*schemas.HISTORY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("publish_id").alias("publish_id")
    )
    dates = [r[0] for r in copies.filter(F.col("_copies") > 1).select("insert_date").distinct().collect()]
    if dates:
        replace_table(copies.select(HISTORY_STORED.fieldNames()), history, partition_by=HISTORY_PARTITIONS)
    return sorted(dates)


# --- relational databases over JDBC ------------------------------------------------------


def jdbc_url_from_env(env: dict) -> str:
    """A PostgreSQL JDBC URL from PG_HOST, PG_PORT (default 5432) and PG_NAME."""
    return f"jdbc:postgresql://{env['PG_HOST']}:{env.get('PG_PORT', '5432')}/{env['PG_NAME']}"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    schema: T.StructType,
    partition_column: str = "sale_id",
    num_partitions: int = 64,
) -> DataFrame:
    """Read a database table in parallel, split on ``partition_column``.

    The bounds come from one ``min``/``max`` query; Spark then issues ``num_partitions``
    range queries. The bounds only decide the split: rows outside them still land in the
    first or last partition, so the result is the same multiset for any bounds.
    """
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=properties,
        )
        .collect()[0]
    )
    if bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    return schemas.conform(df, schema)


def write_jdbc_table_atomic(
    df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 100_000
) -> None:
    """Replace a database table's rows with ``df`` as one unit.

    Spark's JDBC writer commits per task, so the rows first go to a staging table in
    batches of ``batch_size``; then one database transaction empties the target, copies the
    staging rows in and drops the staging table. A failure before that transaction leaves
    the target as it was.
    """
    spark = df.sparkSession
    staging = f"{table}_load_{uuid.uuid4().hex[:8]}"
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    df.limit(0).write.mode("append").jdbc(url, table, properties=options)
    df.write.mode("overwrite").jdbc(url, staging, properties=options)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver", "batchsize"):
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        columns = ", ".join(df.columns)
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        conn.close()

"""Writers for the layered tables and the exactly-once bronze loader."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmarket.schemas import CSV_COLUMNS, bronze_schema
from jobmarket.sources.files import CSV_OPTIONS, JSON_OPTIONS, explode_json_array, source_glob


def write_replace(df: DataFrame, table: str) -> None:
    """Store a query result as ``table``, replacing any previous content.

    The result is written to a new folder beside the old one, and the table
    turns to it only when it is complete: a failed write changes nothing, and
    a query may read the table that it replaces.  Old folders stay, as
    readers may still use them.
    """
    spark = df.sparkSession
    schema, name = table.rsplit(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    path = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        old = spark.table(table).schema.simpleString()
        if spark.catalog.getTable(table).tableType == "EXTERNAL" and old == df.schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)


def write_if_absent(df: DataFrame, table: str) -> None:
    """Store a query result as ``table`` only when no such table exists yet."""
    if not df.sparkSession.catalog.tableExists(table):
        write_replace(df, table)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """A named, unstored query that always reads the current content of its base tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def create_external_table(spark: SparkSession, table: str, path: str, schema_ddl: str) -> None:
    """Declare ``table`` over a Parquet folder (created empty if absent)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION '{path}'")


def start_file_load(
    spark: SparkSession, landing: str, name: str, table_path: str, checkpoint: str,
    max_files_per_batch: int | None = None,
):
    """Start the exactly-once load of source ``name`` (see ``load_files_once``); returns the query."""
    reader = spark.readStream.option("pathGlobFilter", source_glob(name))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if name in CSV_COLUMNS:
        stream = reader.schema(bronze_schema(name)).options(**CSV_OPTIONS).csv(landing)
    else:
        raw = reader.options(**JSON_OPTIONS).schema("data variant").json(landing)
        stream = explode_json_array(raw)
    return (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_load(query, stop_after_batches: int | None = None) -> None:
    """Wait for a load to finish, or stop it once ``stop_after_batches`` batches committed."""
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= stop_after_batches:
            query.stop()
            break
        query.awaitTermination(0.2)
    query.awaitTermination()


def load_files_once(
    spark: SparkSession,
    landing: str,
    name: str,
    table_path: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Append every landing file of source ``name`` not loaded before into the Parquet folder
    ``table_path``, exactly once.

    A file stream with an ``availableNow`` trigger picks up the files that
    arrived since the last run; its checkpoint is the durable record of
    loaded files, and the Parquet file sink commits each batch atomically
    through its own log, so a run stopped part-way resumes without loss or
    repeats.  A file changed in place after loading is not read again.
    ``stop_after_batches`` stops the run early (used to exercise restarts).
    """
    query = start_file_load(spark, landing, name, table_path, checkpoint, max_files_per_batch)
    await_load(query, stop_after_batches)

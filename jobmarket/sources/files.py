"""Readers for a landing area of raw CSV and JSON files.

CSV files are read by position against a declared all-text schema (never
inferred), with RFC-4180 quoting so quotes, commas and newlines inside a
field survive; a record with too few or too many fields fails the load.
``multiLine`` parsing cannot split a file, so parallelism comes from the
number of files in the landing area.

JSON files each hold one outer array; every element becomes one row with a
single semi-structured ``data`` value, keeping keys, values and JSON types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.schemas import CSV_COLUMNS, JSON_TABLES, text_schema

# A quoted empty field ("") is an empty string and only an unquoted empty field
# is NULL; Spark's default null marker ("") would make both NULL, so the marker
# is a text that cannot occur in an export.
CSV_NULL_MARKER = "\u0000null\u0000"

CSV_OPTIONS = {
    "nullValue": CSV_NULL_MARKER,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

# A file that cannot be read as one value fails the load; the default mode would turn it into no rows.
JSON_OPTIONS = {"multiLine": "true", "singleVariantColumn": "data", "mode": "FAILFAST"}


def source_glob(name: str) -> str:
    """File-name pattern of one source in a landing area: ``<name>.<ext>`` or ``<name>-<part>.<ext>``."""
    ext = "csv" if name in CSV_COLUMNS else "json"
    return f"{{{name}.{ext},{name}-*.{ext}}}"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files in a landing area: file name and length in bytes.

    Only file metadata is read (the content column is pruned); empty files
    and names starting with '_' or '.' are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "length")
    return named.where(
        (F.col("length") > 0) & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")
    )


def read_csv_raw(spark: SparkSession, path: str, columns: list[str], glob: str | None = None,
                 multi_line: bool = True) -> DataFrame:
    """CSV files read by position into ``columns``, all text; one header line skipped per file.

    Without ``multi_line`` no field may hold a line break, and a large file is read by many tasks.
    """
    reader = spark.read.schema(text_schema(columns)).options(**{**CSV_OPTIONS, "multiLine": str(multi_line).lower()})
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def explode_json_array(df: DataFrame) -> DataFrame:
    """One row per element of the outer array held in ``data``."""
    return df.select(F.explode(F.col("data").cast("array<variant>")).alias("data"))


def read_json_array(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """JSON array files: one row per array element, as a variant ``data``."""
    reader = spark.read.options(**JSON_OPTIONS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return explode_json_array(reader.json(path))


def read_source(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """The bronze relation of one source from the files in a landing area."""
    if name in CSV_COLUMNS:
        return read_csv_raw(spark, landing, CSV_COLUMNS[name], source_glob(name))
    if name in JSON_TABLES:
        return read_json_array(spark, landing, source_glob(name))
    raise ValueError(f"unknown source {name!r}")

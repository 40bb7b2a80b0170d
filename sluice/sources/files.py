"""File and table sources: any Spark format, CSV as text, JSON, XML, Parquet, tables.

Every reader takes a path (file, folder or glob), caller options and an
optional declared schema.  A path that matches nothing is an error, never an
empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep text exact: quoted multi-line fields intact, quotes
# escaped by doubling, no trimming, no type inference.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field reads as NULL, through a text drawn anew by each process so that no field can hold it; a quoted one as ''.
    "nullValue": f"null {uuid.uuid4()}",
    "emptyValue": "",
}


def scan_format(spark: SparkSession, path: str | list[str], fmt: str, options: dict | None = None, schema=None) -> DataFrame:
    """Read ``path`` in any Spark format with ``options`` and an optional schema."""
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in (options or {}).items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def scan_csv(spark: SparkSession, path, options: dict | None = None, schema=None, columns: list[str] | None = None) -> DataFrame:
    """Delimited text with a header; every column text unless a schema is given."""
    opts = {**EXACT_CSV_OPTIONS, **(options or {})}
    if schema is None and columns is not None:
        schema = text_schema(columns)
    return scan_format(spark, path, "csv", opts, schema)


def scan_json(spark: SparkSession, path, schema, options: dict | None = None) -> DataFrame:
    """JSON-lines files read with a declared (possibly nested) schema."""
    return scan_format(spark, path, "json", options, schema)


def scan_xml(spark: SparkSession, path, row_tag: str, schema, options: dict | None = None) -> DataFrame:
    """One row per ``row_tag`` element, with a declared schema."""
    return scan_format(spark, path, "xml", {"rowTag": row_tag, **(options or {})}, schema)


def scan_parquet(spark: SparkSession, path, schema=None) -> DataFrame:
    """Columnar files; partition folders come back as columns."""
    return scan_format(spark, path, "parquet", None, schema)


def scan_table(spark: SparkSession, name_or_path: str, schema=None) -> DataFrame:
    """A written table by catalog name, or by path (Parquet)."""
    if "/" in name_or_path or ":" in name_or_path:
        return scan_parquet(spark, name_or_path, schema)
    return spark.table(name_or_path)

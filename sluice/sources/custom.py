"""User-supplied connectors on Spark's Python data source API.

A connector lists its pages (one input partition each, read in parallel by
executors) and yields the rows of one page.  ``PagedSource`` is the base a
connector extends; ``JsonPagesSource`` serves a folder of JSON pages, each a
list of objects, the way a paged HTTP API or a NoSQL scan delivers them.
A connector with no pages yields an empty table with the declared schema.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, StructType, TimestampType,
)


class Page(InputPartition):
    def __init__(self, ref):
        super().__init__(ref)
        self.ref = ref


def _value(v, t):
    if v is None:
        return None
    if isinstance(t, TimestampType):
        ts = dt.datetime.fromisoformat(str(v).replace("Z", "+00:00"))
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    if isinstance(t, DateType):
        return dt.date.fromisoformat(str(v)[:10])
    if isinstance(t, DecimalType):
        return decimal.Decimal(str(v))
    if isinstance(t, (LongType, IntegerType)):
        return int(v)
    if isinstance(t, (DoubleType, FloatType)):
        return float(v)
    if isinstance(t, BooleanType):
        return bool(v)
    return str(v)


class PagedReader(DataSourceReader):
    def __init__(self, source: "PagedSource", schema: StructType):
        self.source = source
        self.schema_ = schema

    def partitions(self):
        pages = [Page(p) for p in self.source.pages()]
        return pages or [Page(None)]

    def read(self, partition):
        if partition.ref is None:
            return
        fields = self.schema_.fields
        for record in self.source.records(partition.ref):
            yield tuple(_value(record.get(f.name), f.dataType) for f in fields)


class PagedSource(DataSource):
    """Base connector: override ``pages()`` and ``records(page)``."""

    def pages(self) -> list:
        raise NotImplementedError

    def records(self, page):
        raise NotImplementedError

    def reader(self, schema: StructType):
        return PagedReader(self, schema)


class JsonPagesSource(PagedSource):
    """Pages are the ``*.json`` files of the ``path`` option, in name order."""

    @classmethod
    def name(cls):
        return "json_pages"

    def schema(self):
        raise ValueError("json_pages needs a declared schema")

    def pages(self):
        root = self.options["path"]
        if not os.path.isdir(root):
            return []
        return sorted(os.path.join(root, f) for f in os.listdir(root) if f.endswith(".json"))

    def records(self, page):
        with open(page, encoding="utf-8") as fh:
            yield from json.load(fh)


def scan_custom(spark: SparkSession, source_cls: type[DataSource], schema: StructType, options: dict | None = None) -> DataFrame:
    """Register ``source_cls`` and read through it with a declared schema."""
    spark.dataSource.register(source_cls)
    return spark.read.format(source_cls.name()).schema(schema).options(**(options or {})).load()

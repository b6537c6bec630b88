"""REST table exports: catalog discovery, record arrays to tables, and a throttled fetching source.

A catalog response lists entity sets as ``"name":"<table>"``; each table's response carries its
records in a ``value`` array. Record parsing is ``from_json`` into ``array<map<string,string>>``,
which keeps each record's key order and leaves nested values as JSON text.
"""

from __future__ import annotations

import base64
import time
import urllib.error
import urllib.request
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sitelens.sources.csv_tables import folder_of, write_csv_tables
from sitelens.sources.records import record_cells, record_lines

# A listed table: "name":" then ASCII letters, digits or underscores, then a quote; no spaces.
CATALOG_NAME_PATTERN = r'"name":"([a-zA-Z0-9_]*)"'

#: The columns that name a table.
REST_TABLE = ["catalog_url", "table_name"]

RECORDS_SCHEMA = "struct<value: array<map<string, string>>>"


def is_catalog(url: F.Column) -> F.Column:
    return url.endswith("odata/")


def catalog_tables(bodies: DataFrame) -> DataFrame:
    """(catalog_url, pos, name): every listed name in order of position, from 1."""
    return bodies.where(is_catalog(F.col("url"))).select(
        F.col("url").alias("catalog_url"),
        F.posexplode(F.regexp_extract_all("body", F.lit(CATALOG_NAME_PATTERN), 1)).alias("pos", "name"),
    ).select("catalog_url", (F.col("pos") + 1).cast("int").alias("pos"), "name")


def table_responses(bodies: DataFrame, tables: DataFrame) -> DataFrame:
    """Listed tables with their response row (null when none was stored)."""
    resp = bodies.select(F.col("url").alias("table_url"), "status", "body")
    listed = tables.select("catalog_url", "name", F.concat("catalog_url", "name", F.lit("/")).alias("table_url"))
    return listed.join(resp, "table_url", "left")


def fetch_failures(bodies: DataFrame) -> DataFrame:
    """(catalog_url, name, reason) for listed tables whose response is missing, failed or has no
    record array."""
    r = table_responses(bodies, catalog_tables(bodies))
    values = F.from_json("body", "struct<value: array<string>>")["value"]
    reason = (
        F.when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(values.isNull(), F.lit("no_value"))
    )
    return r.select("catalog_url", "name", reason.alias("reason")).where(F.col("reason").isNotNull()).dropDuplicates(
        ["catalog_url", "name"]
    )


def table_records(bodies: DataFrame) -> DataFrame:
    """(catalog_url, table_name, row_pos, record map) for good responses of listed tables."""
    r = table_responses(bodies, catalog_tables(bodies)).where(F.col("status") == 200).dropDuplicates(
        ["catalog_url", "name"]
    )
    return r.select(
        "catalog_url", F.col("name").alias("table_name"),
        F.posexplode(F.from_json("body", RECORDS_SCHEMA)["value"]).alias("p", "record"),
    ).select("catalog_url", "table_name", (F.col("p") + 1).cast("bigint").alias("row_pos"), "record")


def records_to_cells(bodies: DataFrame) -> DataFrame:
    """One row per (catalog, table, record, column); a key a record lacks gives null."""
    return record_cells(table_records(bodies), REST_TABLE)


def write_rest_tables(records: DataFrame, out_dir: str) -> None:
    """One CSV with header per table of ``records``, in ``out_dir/catalog=<folder>-<digest>/table=<name>/``."""
    lines = record_lines(records, REST_TABLE).select(folder_of(F.col("catalog_url")).alias("catalog"), F.col("table_name").alias("table"), "row_pos", "cells")
    write_csv_tables(lines, ["catalog", "table"], ["row_pos"], out_dir)


# --- fetching -----------------------------------------------------------------------------------


def fetch(url: str, user: str | None, password: str | None, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``url`` with basic authentication; (status, body text).

    Works for http(s) and file URLs; a file URL naming a folder (ending in '/') reads the folder's
    ``index`` file, so a stored copy of an API can be replayed.
    """
    if url.startswith("file:") and url.endswith("/"):
        url = url + "index"
    req = urllib.request.Request(url)
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        req.add_header("Authorization", f"Basic {token}")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, FileNotFoundError, IsADirectoryError) as e:
        return 404, str(e)


class _Tables(InputPartition):
    def __init__(self, urls: list[str]):
        self.urls = urls


class RestTablesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options["base_url"]
        if not self.base.endswith("/"):
            self.base += "/"
        self.user = options.get("user")
        self.password = options.get("password")
        self.delay = float(options.get("delay", "0.1"))
        self.max_concurrent = int(options.get("max_concurrent", "4"))

    def partitions(self):
        import re

        status, body = fetch(self.base, self.user, self.password)
        names = re.findall(CATALOG_NAME_PATTERN, body) if status == 200 else []
        urls = [self.base] + [f"{self.base}{n}/" for n in names]
        k = max(1, min(self.max_concurrent, len(urls)))
        return [_Tables(urls[i::k]) for i in range(k)]

    def read(self, partition: _Tables):
        for url in partition.urls:
            time.sleep(self.delay)
            status, body = fetch(url, self.user, self.password)
            yield (url, datetime.utcnow(), status, body)


class RestTablesDataSource(DataSource):
    """``spark.read.format("rest_tables").option("base_url", ...)``: the catalog and every listed
    table as (url, fetched_at, status, body). Fetches run on executors, at most ``max_concurrent`` at
    a time, each after ``delay`` seconds; there is no paging or retry."""

    @classmethod
    def name(cls):
        return "rest_tables"

    def schema(self):
        return "url string, fetched_at timestamp_ntz, status int, body string"

    def reader(self, schema):
        return RestTablesReader(self.options)

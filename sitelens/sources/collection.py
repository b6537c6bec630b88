"""Board-item document collections: typed fields from JSON bodies and snapshot backups.

Bodies are parsed once into ``VARIANT`` (``try_parse_json``), whose value types tell a boolean from a
number from a string, so coercion rules can follow the JSON type as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.values import NUMBER_TEXT
from sitelens.session import cut_lineage
from sitelens.sources.standing import read_snapshot, write_snapshot

#: The busiest board, which jobs on a single board read by default.
HOT_BOARD = "BRD-000000"


def scan_collection(spark, source: str, equals: str | None = None, fmt: str = "json", options: dict | None = None,
                    field: str | Column = "boardId"):
    """Documents of a collection whose ``field`` (a column or its name) equals ``equals`` (all when None).

    ``fmt='mongodb'`` reads a live collection through the MongoDB Spark connector, which pushes the
    filter to the server; ``json`` reads a collection export. The filter is a column predicate either
    way, so Catalyst hands it to the source.
    """
    df = spark.read.format(fmt).options(**(options or {})).load(source)
    return df if equals is None else df.where((F.col(field) if isinstance(field, str) else field) == F.lit(equals))


def parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(value: Column, raw: Column) -> Column:
    """'boolean', 'integer', 'decimal', 'string', 'null', 'object', 'array', or 'missing'.

    ``value`` is the field as a variant, ``raw`` its JSON text (``get_json_object``). Variants
    normalise ``1.0`` to a whole decimal, so integer versus decimal is read from the text as
    written: a number without '.', 'e' or 'E' is an integer.
    """
    t = F.schema_of_variant(value)
    number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(number & ~raw.rlike("[.eE]"), F.lit("integer"))
        .when(number, F.lit("decimal"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(t))
    )


def kind_of(body: Column, v: Column, name: str) -> Column:
    return json_type(field(v, name), F.get_json_object(body, f"$.{name}"))


def coerce_flag(value: Column, kind: Column) -> Column:
    """True only for JSON true or the number 1 (1.0 too); anything else is false."""
    as_bool = F.try_variant_get(value, "$", "boolean")
    as_num = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "boolean", F.coalesce(as_bool, F.lit(False)))
        .when(kind.isin("integer", "decimal"), F.coalesce(as_num == 1.0, F.lit(False)))
        .otherwise(F.lit(False))
    )


def coerce_amount(value: Column, kind: Column, default: float = 0.0) -> Column:
    """A JSON number as is; a string that, trimmed, is a plain decimal or exponent number, its value;
    anything else ``default``."""
    text = F.trim(F.try_variant_get(value, "$", "string"))
    return (
        F.when(kind.isin("integer", "decimal"), F.try_variant_get(value, "$", "double"))
        .when((kind == "string") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
        .otherwise(F.lit(default))
    )


def board_items(docs: DataFrame) -> DataFrame:
    """(doc_key, board, title, status, approved, cost_estimate) with the two fields coerced."""
    v = parsed(F.col("body"))
    return docs.select(
        "doc_key",
        F.try_variant_get(v, "$.boardId", "string").alias("board"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.status", "string").alias("status"),
        coerce_flag(field(v, "approved"), kind_of(F.col("body"), v, "approved")).alias("approved"),
        coerce_amount(field(v, "cost_estimate"), kind_of(F.col("body"), v, "cost_estimate")).alias("cost_estimate"),
    )


def field_type_profile(docs: DataFrame, fields=("approved", "cost_estimate")) -> DataFrame:
    """(board, field, json_type, n) before any coercion."""
    v = parsed(F.col("body"))
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), kind_of(F.col("body"), v, f).alias("json_type")) for f in fields]))
    return (
        docs.select(F.try_variant_get(v, "$.boardId", "string").alias("board"), cells.alias("c"))
        .groupBy("board", F.col("c.field").alias("field"), F.col("c.json_type").alias("json_type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Formats that store folders of files: a backup in one of these is a new snapshot, read with
# ``read_backup``; any other format is a connector that replaces the target collection.
FILE_FORMATS = ("parquet", "json", "orc", "csv", "avro", "text", "delta")


def replace_backup(snapshot: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Replace the backup collection at ``target`` with ``snapshot``, keeping document ids.

    The snapshot is materialised first (a reliable checkpoint) and an empty one is refused, so a
    failed read never wipes the backup. ``fmt='mongodb'`` (or any connector format) overwrites the
    target collection through the connector; file formats write a new snapshot under ``target``,
    which takes the place of the one before for every later ``read_backup``.
    """
    snap = cut_lineage(snapshot)
    if snap.isEmpty():
        raise ValueError("refusing to replace the backup with an empty snapshot")
    if fmt in FILE_FORMATS:
        write_snapshot(snap.sparkSession, {"documents": snap}, target, fmt)
    else:
        snap.write.format(fmt).options(**(options or {})).mode("overwrite").save(target)
    return snap


def read_backup(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The documents of the newest backup that ``replace_backup`` wrote to ``target``."""
    return read_snapshot(spark, target, "documents", fmt)

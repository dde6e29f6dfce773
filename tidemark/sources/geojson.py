"""GeoJSON address files: one feature per line, or one FeatureCollection document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPERTIES = "struct<number:string,street:string,city:string,region:string,postcode:string>"
COLLECTION_SCHEMA = f"type string, features array<struct<type:string,properties:{PROPERTIES}>>"
LINES_SCHEMA = f"type string, properties {PROPERTIES}"


def geojson_collection_scan(spark: SparkSession, path: str) -> DataFrame:
    """Features of a FeatureCollection file: ord (0-based position among all features)
    and the five address fields verbatim (nulls kept); features without properties skipped.

    A JSON document cannot be split, so Spark reads each collection file in one
    task; large indexes should be kept one feature per line instead.
    """
    doc = spark.read.option("multiLine", True).schema(COLLECTION_SCHEMA).json(path)
    feats = doc.select(F.posexplode("features").alias("ord", "f"))
    return (feats.filter(F.col("f.properties").isNotNull())
            .select(F.col("ord").cast("bigint").alias("ord"),
                    *[F.col(f"f.properties.{p}").alias(p)
                      for p in ("number", "street", "city", "region", "postcode")]))


def geojson_lines_read(spark: SparkSession, path: str) -> DataFrame:
    """Features of line-delimited GeoJSON files with their file order.

    Splittable, so large files are read in parallel. ``ord`` orders features
    as they appear: by file path, then the byte offset of the block a task
    read, then the row's position within the task (``monotonically_increasing_id``
    grows with the row order inside a partition). It feeds first-wins and
    last-wins aggregates directly, without numbering lines in one task.
    """
    df = spark.read.schema(LINES_SCHEMA).json(path)
    ord_ = F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))
    return df.select(ord_.alias("ord"), "type", "properties")

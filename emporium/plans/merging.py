"""Idempotent merges of repeated, late and redelivered deliveries into curated tables.

Rows sharing a key are identical copies, so merging a delivery means adding
the keys the curated table lacks. Each merge writes its new rows as a part of
its own and then names that part in the table's manifest, one empty file in
`_parts`. Only named parts are read, by merges and by readers alike: what a
stopped merge left behind counts for nothing, and running it again adds its
keys. A delivery that brings no new key writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import exists

MANIFEST = "_parts"


def committed_parts(spark: SparkSession, target: str) -> list[str]:
    """Folders of the parts that the manifest names."""
    if not exists(spark, f"{target}/{MANIFEST}"):
        return []
    manifest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{MANIFEST}")
    files = manifest.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(manifest)
    return sorted(f"{target}/{f.getPath().getName()}" for f in files)


def commit_part(spark: SparkSession, target: str, part: str) -> None:
    """Name a finished part in the manifest; creating the file is the commit."""
    entry = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{MANIFEST}/{part}")
    entry.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(entry, False).close()


def read_curated(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The curated table: every committed part, with the declared columns."""
    parts = committed_parts(spark, target)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def merge_new_keys(spark: SparkSession, delivery: DataFrame, target: str, key: str, schema: T.StructType) -> int:
    """Merge one delivery into the curated table at `target` keyed by `key`; return the rows added."""
    # Rows sharing a key are identical, so a full-row distinct keeps one per key.
    rows = delivery.select(*schema.fieldNames()).distinct()
    low, high = rows.agg(F.min(key), F.max(key)).first()
    # Files whose keys all lie outside the delivery's range are skipped.
    known = read_curated(spark, target, schema).select(key).where(F.col(key).between(F.lit(low), F.lit(high)))
    part = f"part-{uuid.uuid4().hex}"
    rows.join(known, key, "left_anti").select(*schema.fieldNames()).write.parquet(f"{target}/{part}")
    added = spark.read.schema(schema).parquet(f"{target}/{part}").count()
    if added:
        commit_part(spark, target, part)
    return added

"""Loading jobs: curate the raw tables and quarantine the rows that break the schema.

`ingest_tables` settles parents before children, level by level of the
foreign-key graph, with the tables of one level running at the same time. Each table is read with its
declared types (a missing column or another type stops the load). Bad key
values are found from the key columns alone, exact copies collapse, and every
distinct row is tagged with the rules it breaks.
One write per table puts clean rows under `<target>/<table>/outcome=loaded`
and rejected rows, with their broken rules, under `outcome=rejected`; the
loaded rows are read back as the parent set their children's foreign keys
must match, so rejections cascade. Each table is written with overwrite, so a
rerun after a stop replaces partial output with the same tables, and the
read-back cuts lineage between tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.quality import SuspectKeys, enforce_constraints, suspect_keys, tag_constraint_violations
from emporium.schema import LOAD_ORDER, TABLES, load_levels
from emporium.session import exists, job_dir
from emporium.sources.tables import Tables, check_schema, read_table

SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


def _settle(spark: SparkSession, source: str, target: str, name: str, parents: dict[str, DataFrame]) -> tuple:
    """Tag, split and write one table against its loaded parents; return its counts."""
    raw = read_table(spark, source, name)
    rows = {table: df.count() for table, df in {**parents, name: raw}.items()}
    tagged = enforce_constraints(raw, name, SuspectKeys(suspect_keys(raw, name, parents, rows)))
    outcome = F.when(F.size("broken_rules") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{target}/{name}")
    counts = {
        r.outcome: r.n
        for r in spark.read.parquet(f"{target}/{name}").groupBy("outcome").agg(F.count("*").alias("n")).collect()
    }
    return (name, rows[name], counts.get("loaded", 0), counts.get("rejected", 0))


def ingest_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the eleven tables of `source` under `target`; see `curated` and `quarantined` to read them.

    Tables settle level by level of the foreign-key graph. Tables of one level
    have all their parents loaded already, so their jobs run at the same time.
    """
    for name in LOAD_ORDER:
        check_schema(spark, source, TABLES[name])
    loaded: dict[str, DataFrame] = {}
    summary: dict[str, tuple] = {}
    for level in load_levels():

        def settle(name: str) -> tuple:
            return _settle(spark, source, target, name, {p: loaded[p] for _, p in TABLES[name].foreign})

        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for row in pool.map(settle, level):
                summary[row[0]] = row
        for name in level:
            loaded[name] = curated(spark, target, name)
    return spark.createDataFrame([summary[name] for name in LOAD_ORDER], SUMMARY)


def curated(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The loaded rows of one table, with its declared columns (none when every row was rejected)."""
    path = f"{target}/{name}/outcome=loaded"
    if not exists(spark, path):
        return spark.createDataFrame([], TABLES[name].struct)
    return spark.read.schema(TABLES[name].struct).parquet(path)


def quarantined(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rejected rows of one table with the rules each broke (none when every row loaded)."""
    path = f"{target}/{name}/outcome=rejected"
    schema = T.StructType([*TABLES[name].struct.fields, T.StructField("broken_rules", T.ArrayType(T.StringType()))])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Curate the tables of `path` into a new folder of the session's shared folder."""
    return ingest_tables(spark, path, job_dir(spark, "ingest"))


def quarantine_rows(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write every rule-breaking distinct row, tagged with its rules, to `target`; return it."""
    tag_constraint_violations(Tables(spark, path)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def constraint_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return quarantine_rows(spark, path, job_dir(spark, "quarantine"))

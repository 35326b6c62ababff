"""Build the seven business reports and write each to its own folder.

Reports share no state, so their order does not matter and several are
built at once from separate threads of the driver. Each report is
written with overwrite, which replaces earlier output and lets a rerun after
a stop rebuild whatever is missing with the same result. Report outputs are
bounded (top-k lists, segments, categories, a single row), so each is written
as one sorted file, which keeps its row order.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.operators import reports
from emporium.session import job_dir
from emporium.sources.tables import Tables

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "store_margin": reports.store_margin,
    "segment_order_value": reports.segment_order_value,
    "promotion_discount_ratio": reports.promotion_discount_ratio,
    "stacking_risk": reports.stacking_risk,
    "product_return_rates": reports.product_return_rates,
    "category_net_margin": reports.category_net_margin,
    "promoted_order_value": reports.promoted_order_value,
}

SUMMARY = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])


def run_reports(spark: SparkSession, path: str, target: str, parallel: int = 4) -> DataFrame:
    """Write each report to `target`/<name>; reports share no state, so up to `parallel` run at once."""
    db = Tables(spark, path)

    def write(name: str) -> tuple[str, int]:
        out = f"{target}/{name}"
        REPORTS[name](db).coalesce(1).write.mode("overwrite").parquet(out)
        return name, spark.read.parquet(out).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(write, REPORTS))
    return spark.createDataFrame(written, SUMMARY)


def report_run(spark: SparkSession, path: str) -> DataFrame:
    return run_reports(spark, path, job_dir(spark, "reports"))

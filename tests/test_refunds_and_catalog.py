"""Refund and settlement reports, the SQL catalogue, and published versions of the tables."""

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporium.operators import reference_sql
from emporium.operators.settlement import close_month, month_statement
from emporium.plans import queries
from emporium.plans.snapshots import publish, read_version, versions
from emporium.schema import LOAD_ORDER, TABLES
from emporium.sources.tables import Tables
from tests.compare import assert_same, duck, normalized
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["refund_latency_by_store", "payment_refund_mismatches", "over_returned_lines", "store_settlement_statement"])
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert assert_same(getattr(queries, name)(spark, path), duck(path), reference_sql(name)) > 0


def test_months_closed_one_by_one_carry_the_balance(spark):
    db = Tables(spark, os.path.join(data_root(), "odd"))
    full = {}
    for row in queries.store_settlement_statement(spark, db.path).collect():
        full.setdefault(row.statement_month, []).append(row)
    folder = tempfile.mkdtemp(prefix="emporium-settlement-")
    first = min(full)
    for n in [0, 1, 2, 2, 3]:
        month = date(first.year + (first.month - 1 + n) // 12, (first.month - 1 + n) % 12 + 1, 1)
        got = close_month(db, folder, month)
        assert sorted(normalized(got.collect())) == sorted(normalized(full.get(month, [])))
    assert month_statement(spark, folder, first).count() == len(full[first])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_describes_the_stored_columns(spark, folder):
    path = os.path.join(data_root(), folder)
    expected = []
    names = {"int32": "int", "int64": "bigint", "string": "string", "large_string": "string", "date32[day]": "date", "timestamp[us]": "timestamp_ntz", "decimal128(18, 2)": "decimal(18,2)"}
    for name in LOAD_ORDER:
        table = pq.read_table(os.path.join(path, f"{name}.parquet"))
        for i, column in enumerate(table.column_names, 1):
            values = table[column].to_pylist()
            known = [v for v in values if v is not None]
            expected.append((TABLES[name].label, column, i, names[str(table[column].type)], len(values) - len(known), len(set(known))))
    assert sorted(map(tuple, queries.sql_table_catalog(spark, path).collect())) == sorted(expected)
    joined = spark.sql("SELECT count(*) FROM orderitems i JOIN ORDERS o ON i.order_id = o.order_id JOIN Stores s ON s.store_id = o.store_id").first()[0]
    assert joined == duck(path).execute("SELECT count(*) FROM order_items JOIN shop_orders o USING (order_id) JOIN stores USING (store_id)").fetchone()[0]
    assert spark.table("returns").count() == pq.read_metadata(os.path.join(path, "return_requests.parquet")).num_rows


def test_versions_are_published_whole(spark):
    folder = tempfile.mkdtemp(prefix="emporium-versions-")

    def number(*values):
        return spark.createDataFrame([(v,) for v in values], "n long")

    assert versions(spark, folder) == []
    assert publish(spark, folder, {"stores": number(1), "customers": number(1, 2)}) == 1
    reader = read_version(spark, folder)

    broken = number(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, folder, {"stores": number(7, 8, 9), "customers": broken})
    assert versions(spark, folder) == [1]
    assert read_version(spark, folder)["stores"].count() == 1
    assert publish(spark, folder, {"stores": number(7, 8, 9)}) == 2
    assert [read_version(spark, folder, v)["stores"].count() for v in (1, 2, None)] == [1, 3, 3]
    assert read_version(spark, folder, 2)["customers"].count() == 2
    assert reader["stores"].count() == 1
    with pytest.raises(LookupError):
        read_version(spark, folder, 3)

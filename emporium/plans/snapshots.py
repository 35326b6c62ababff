"""Numbered versions of all tables, published as one.

A version is a list of table folders. It exists once that list is completely
written, after all of its tables; until then readers get the version before.
Tables that a publication doesn't bring are taken over from the version before
without copying them. Publish from one job at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import exists, names_in
from emporium.sources.tables import Tables

LIST = "versions"


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of all complete versions, oldest first."""
    found = [name for name in names_in(spark, f"{folder}/{LIST}") if name.isdecimal()]
    return sorted(int(name) for name in found if exists(spark, f"{folder}/{LIST}/{name}/_SUCCESS"))


def table_folders(spark: SparkSession, folder: str, number: int) -> dict[str, str]:
    """Where the tables of a version are."""
    rows = spark.read.schema("table_name string, place string").json(f"{folder}/{LIST}/{number}").collect()
    return {r.table_name: f"{folder}/{r.place}" for r in rows}


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> int:
    """Publish `tables` as the next version and return its number.

    What a stopped publication wrote counts for nothing, and it can be run again.
    """
    known = versions(spark, folder)
    places = {name: path.removeprefix(f"{folder}/") for name, path in table_folders(spark, folder, known[-1]).items()} if known else {}
    run = f"tables/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{run}/{name}")
        places[name] = f"{run}/{name}"
    number = known[-1] + 1 if known else 1
    listed = spark.createDataFrame(sorted(places.items()), "table_name string, place string")
    # A list that a stopped publication left incomplete is replaced.
    listed.coalesce(1).write.mode("overwrite").json(f"{folder}/{LIST}/{number}")
    return number


def read_version(spark: SparkSession, folder: str, number: int | None = None) -> Tables:
    """All tables of one version, by default the newest; later publications don't change what it reads."""
    known = versions(spark, folder)
    number = known[-1] if number is None and known else number
    if number not in known:
        raise LookupError(f"no version {number} under {folder}")
    places = table_folders(spark, folder, number)
    return Tables(spark, folder, {name: spark.read.parquet(path) for name, path in places.items()})

"""Commerce analytics on PySpark over eleven tables of a multi-store shop.

Start with `emporium.plans.queries`, where every named job takes a Spark
session and a folder of tables; `emporium.operators` holds the DataFrame
operators the jobs compose, `emporium.sources.tables.Tables` the typed,
de-duplicated table views, and `emporium.streaming.jobs` the streaming jobs.
`python -m emporium --list` lists the jobs.
"""

"""Helpers to build small tables and compare results with reference SQL."""

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def duck_rows(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            src = os.path.join(root, f)
            src = os.path.join(src, "*.parquet") if os.path.isdir(src) else src
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{src}'")
    return con.sql(sql).fetchall()


def assert_same(df, root, sql):
    got = bag(df.collect())
    want = bag(duck_rows(root, sql))
    assert len(got) == len(want)
    assert got == want


def write_tables(spark, folder, **tables):
    """Write small test tables as ``{name}.parquet`` under ``folder``; returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

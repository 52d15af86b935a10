"""Reference SQL over the test tables, and comparison of rows as bags."""

import os

import duckdb

TABLES = (
    "residents",
    "vehicles",
    "dwellings",
    "resident_batches",
    "vehicle_intake",
    "dwelling_intake",
    "places",
    "car_models",
    "migration_requests",
)


def duck_for(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    """Rows as a sorted list of tuples, timestamps made naive, for bag comparison."""
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same(spark_df, duck_con, sql):
    got = as_bag(spark_df.collect())
    want = as_bag(duck_con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

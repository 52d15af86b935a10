"""Run one migration as a Spark application: ``python -m flatreg.migrate ...`` or ``spark-submit flatreg/migrate.py ...``.

Filters arrive as flags and reach Spark as column literals; nothing passes
through a shell. Each of the four stores has a format, an address, a table, a user and
options of its own; passwords come from environment variables, as flags can be
read by other users. Any failing step (an invalid mode or cap, an unreadable
store, a refused write) ends the run with exit status 1.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from flatreg import specs
from flatreg.plans.stores import migrate
from flatreg.stores import Store, table_store

SOURCES = {"residents": specs.RESIDENTS, "dwellings": specs.DWELLINGS, "vehicles": specs.VEHICLES}


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Write flat owner documents to an index.")
    p.add_argument("--base-dir", default=None, help="folder with <table>.parquet for each source without an address of its own")
    p.add_argument("--index", default=None, help="index folder to write; short for --index-address and --index-table")
    for name in (*SOURCES, "index"):
        p.add_argument(f"--{name}-format", default="json" if name == "index" else "parquet", help=f"format of the {name} store, see flatreg.stores")
        p.add_argument(f"--{name}-address", default=None, help="folder, JDBC URL, or host and port")
        p.add_argument(f"--{name}-table", default=name, help=f"table, keyspace.table or index (default: {name})")
        p.add_argument(f"--{name}-user", default=None, help=f"user name; the password is read from {password_name(name)}")
        p.add_argument(f"--{name}-option", action="append", default=[], metavar="NAME=VALUE", help="option for Spark's reader or writer; may be repeated")
    p.add_argument("--city-names", default=None, help="comma-separated owner cities; absent: all")
    p.add_argument("--district-names", default=None, help="comma-separated owner districts; absent: all")
    p.add_argument("--write-mode", default=None, help="overwrite (default), append, ignore, error, errorifexists")
    p.add_argument("--batch-entries", type=int, default=None, help="documents per bulk write (default 1000)")
    p.add_argument("--batch-bytes", default=None, help="bytes per bulk write, such as 1mb (default)")
    args = p.parse_args(argv)
    for name in SOURCES:
        if not (args.base_dir or getattr(args, f"{name}_address")):
            p.error(f"--base-dir or --{name}-address is needed")
    if not (args.index or args.index_address):
        p.error("--index or --index-address is needed")
    return args


def password_name(store: str) -> str:
    return f"{store.upper()}_PASSWORD"


def named_store(args: argparse.Namespace, name: str) -> Store:
    """The store that the flags describe."""
    kind, address, table, user, options = (getattr(args, f"{name}_{part}") for part in ("format", "address", "table", "user", "option"))
    if address is None and name in SOURCES:
        return table_store(args.base_dir, SOURCES[name])
    if address is None:
        address, table = os.path.split(args.index.rstrip("/"))
    return Store(kind, address, table, user, os.environ.get(password_name(name)), dict(o.split("=", 1) for o in options))


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("flatreg-migrate").getOrCreate()
    try:
        stores = [named_store(args, name) for name in (*SOURCES, "index")]
        written = migrate(spark, *stores, args.city_names, args.district_names, args.write_mode, args.batch_entries, args.batch_bytes)
        print(f"index {stores[-1].path}: {written.count()} documents")
        return 0
    except Exception as exc:
        print(f"migration failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())

"""flatreg: turn registry tables held in separate stores into flat search documents.

The library is a set of DataFrame -> DataFrame operators with I/O at the edges.
The caller owns the SparkSession; every function takes DataFrames or paths as
arguments and returns a lazy DataFrame, so Catalyst plans the whole job.

Subpackages:

- ``specs``       table schemas, keys and column rules
- ``sources``     readers: Parquet tables, JDBC, keyed (partitioned) stores, catalogues
- ``sinks``       index writer with bulk batching, JDBC loads, keyed upserts
- ``functions``   column-level helpers: request lists, validation rules, hashing
- ``operators``   renames, filters, joins, checks, profiles, generators, upserts
- ``plans``       end-to-end jobs composed from the operators
- ``streaming``   Structured Streaming versions of the intake loads and upserts
"""

__all__ = ["specs"]

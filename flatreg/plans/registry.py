"""The registry kept up to date: loads, upserts and the index, run after run on the same stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatreg import specs
from flatreg.functions.sizing import broadcast_if_small
from flatreg.operators import owners
from flatreg.plans import history
from flatreg.session import checkpoint_root, new_work_dir, staged
from flatreg.sources.tables import read_table

#: Days of a backlog that are caught up in one run.
BACKLOG_DAYS = 30

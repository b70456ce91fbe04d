"""Incremental intake of monthly cohort exports.

New month-end exports land as Parquet files.  ``snapshot_intake`` reads only
the files not seen before (Structured Streaming file source with an
available-now trigger and a checkpoint of its own) and merges each batch into
the snapshot table, which is partitioned by report month.  Of a cohort and
month the row loaded last stays, so late and restated rows replace their own
key only, and a batch that is delivered again changes nothing.  Rows whose
open or close month cannot be read are set aside.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.session import cut_lineage, results_dir
from fundcast.sources.cohorts import latest_load, snapshot_rows
from fundcast.sources.tables import table_path

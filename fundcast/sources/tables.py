"""Raw table access.

Tables are Parquet files or folders named after the table inside one data
folder.  Reading is lazy: filters and column choices made by the callers are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, LongType, StructType

from fundcast.functions.codes import nan_to_null

RAW_TABLES = (
    "deposit_cohorts",
    "deposit_contracts",
    "new_business",
    "account_funds",
    "party_versions",
    "balance_versions",
    "ledger_entries",
    "ftp_feed",
    "option_spreads",
    "scenario_inputs",
    "book_targets",
    "market_rates",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _plain_name(name: str) -> str:
    """A column name without quotes, brackets, braces and prefix, in lower case."""
    return re.sub(r"[\"'`\[\]{}()]", "", name).rsplit(".", 1)[-1].strip().lower()


def conform_table(df: DataFrame, declared: str) -> DataFrame:
    """An exported table under its declared column names and types.

    ``declared`` is a DDL schema; its columns come in its order and others
    are left out.  Decimals without decimal places become 64-bit integers,
    other decimals doubles, and NaN null, before the declared type is
    applied.  A declared column that is missing, or that two exported
    columns match, raises ``ValueError``.
    """
    exported = defaultdict(list)
    for field in df.schema.fields:
        exported[_plain_name(field.name)].append(field)
    columns = []
    for want in StructType.fromDDL(declared).fields:
        found = exported[_plain_name(want.name)]
        if len(found) != 1:
            raise ValueError(f"column {want.name}: {len(found)} exported columns match")
        name, kind = found[0].name.replace("`", "``"), found[0].dataType
        value = F.col(f"`{name}`")
        if isinstance(kind, DecimalType):
            value = value.cast(DoubleType() if kind.scale else LongType())
        elif isinstance(kind, (DoubleType, FloatType)):
            value = nan_to_null(value)
        columns.append(value.cast(want.dataType).alias(want.name))
    return df.select(*columns)

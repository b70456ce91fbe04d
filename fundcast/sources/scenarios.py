"""Rate scenarios as submitted, parsed into long monthly parameter rows.

A payload is either a JSON object of parameter name -> array of one value per
forecast month (``keyed``), a JSON array of ``{"name", "values"}`` objects
(``list``), or a JSON string holding either.  Bare ``NaN`` values are allowed
and read as null.  Parsing runs in the JVM (``from_json``); nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.codes import nan_to_null, normalise_currency

_KEYED_SCHEMA = "map<string,array<double>>"
_LIST_SCHEMA = "array<struct<name:string,values:array<double>>>"
_JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def _unwrap(payload) -> F.Column:
    """A payload that is a JSON string is replaced by the text it holds."""
    t = F.trim(payload)
    inner = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", _JSON_OPTIONS)[0]
    return F.trim(F.when(t.startswith('"'), inner).otherwise(t))


def parse_payloads(inputs: DataFrame) -> DataFrame:
    """Add ``params``: array of (name, values) structs, null when unreadable."""
    text = _unwrap(F.col("payload"))
    keyed = F.from_json(text, _KEYED_SCHEMA, _JSON_OPTIONS)
    listed = F.from_json(text, _LIST_SCHEMA, _JSON_OPTIONS)
    from_keyed = F.transform(
        F.map_entries(keyed), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("values"))
    )
    listed_ok = F.when(
        F.exists(listed, lambda e: e["name"].isNull()), F.lit(None)
    ).otherwise(listed)
    params = (
        F.when(text.startswith("{"), from_keyed)
        .when(text.startswith("["), listed_ok)
        .otherwise(F.lit(None))
    )
    return inputs.withColumn("params", params)


def ingest_scenarios(inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submitted scenarios into (long parameter rows, quarantined rows).

    Element i (from 0) of a parameter's array belongs to the month-end
    ``origin_dt + i + 1`` months; elements at or beyond ``horizon_months``
    are ignored.  Names are trimmed and lower-cased, ``RUR`` becomes ``RUB``
    and NaN becomes null.  Payloads that cannot be read go to the second
    frame with a reason, untouched.
    """
    parsed = parse_payloads(inputs)
    rejected = parsed.where(F.col("params").isNull()).drop("params").withColumn(
        "reason", F.lit("unreadable payload")
    )
    good = parsed.where(F.col("params").isNotNull())
    per_param = good.select(
        "scenario_id",
        normalise_currency("currency").alias("currency"),
        "origin_dt",
        "horizon_months",
        F.explode("params").alias("p"),
    )
    per_value = per_param.select(
        "scenario_id",
        "currency",
        "origin_dt",
        "horizon_months",
        F.lower(F.trim(F.col("p.name"))).alias("param"),
        F.posexplode(F.col("p.values")).alias("pos", "value"),
    ).where(F.col("pos") < F.col("horizon_months"))
    long = per_value.select(
        "scenario_id",
        "currency",
        "param",
        F.last_day(F.add_months(F.col("origin_dt"), F.col("pos") + 1)).alias("report_dt"),
        nan_to_null("value").alias("value"),
    )
    return long, rejected


def scenario_origins(inputs: DataFrame) -> DataFrame:
    """Origin and horizon per scenario and currency."""
    return inputs.select(
        "scenario_id",
        normalise_currency("currency").alias("currency"),
        "origin_dt",
        "horizon_months",
    ).dropDuplicates(["scenario_id", "currency"])


def write_scenarios(long: DataFrame, rejected: DataFrame, out_dir: str) -> None:
    """Write the parameter table (partitioned by scenario) and the quarantine."""
    (
        long.write.mode("overwrite")
        .partitionBy("scenario_id")
        .parquet(f"{out_dir}/scenario_params")
    )
    rejected.write.mode("overwrite").parquet(f"{out_dir}/scenario_quarantine")


def wide_drivers(long: DataFrame, params) -> DataFrame:
    """One row per scenario, currency and month with the named parameters as columns."""
    aggs = [F.max(F.when(F.col("param") == p, F.col("value"))).alias(p) for p in params]
    return long.groupBy("scenario_id", "currency", "report_dt").agg(*aggs)

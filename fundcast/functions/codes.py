"""Business codes: tenors, segments, options, currencies and feed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deposit tenors in days and the matching terms in months.
TENOR_DAYS = (90, 180, 365, 548, 730, 1095)
TENOR_MONTHS = (3, 6, 12, 18, 24, 36)

# Segment codes of the cohort tables and their names in rate tables.
SEGMENT_NAMES = {0: "mass", 1: "priv", 2: "vip"}

# Option code = 2 x top-up allowed + withdrawal allowed.
OPTION_NAMES = {0: "r0s0", 1: "r0s1", 2: "r1s0", 3: "r1s1"}

# Tenor labels of the daily rate feed and their length in days.
FEED_TENOR_DAYS = {"1M": 30, "3M": 90, "6M": 180, "1Y": 365, "18M": 548, "2Y": 730, "3Y": 1095}

# Balance bands used in tenor-mix reports: tenor in days -> band number.
TENOR_BAND = {90: 2, 180: 3, 365: 5, 548: 6, 730: 6, 1095: 7}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_currency(c, default: str | None = None) -> Column:
    """Trimmed upper-case code; ``RUR`` is the old code of ``RUB``."""
    up = F.upper(F.trim(_col(c)))
    out = F.when(up == "RUR", F.lit("RUB")).otherwise(up)
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return out


def tenor_days_from_label(c) -> Column:
    """Feed tenor label to days; other labels give null."""
    m = F.create_map(*[x for k, v in FEED_TENOR_DAYS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.upper(F.trim(_col(c)))).cast("int")


def nan_to_null(c) -> Column:
    """NaN becomes null, so that aggregates and ``greatest`` behave."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def tenor_months_to_days(c) -> Column:
    """Term in months (3, 6, 12, 18, 24, 36) to tenor days."""
    m = F.create_map(*[x for k, v in zip(TENOR_MONTHS, TENOR_DAYS) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c).cast("int"))


def tenor_days_to_months(c) -> Column:
    m = F.create_map(*[x for k, v in zip(TENOR_DAYS, TENOR_MONTHS) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c).cast("int"))


def floor_tenor(term_months) -> Column:
    """Largest tenor whose term in months is not longer than ``term_months``.

    Shorter terms take the first tenor (90 days).  This is the rule used for
    rate lookups; it differs from ``bucket_tenor`` (5 months is 90 days here).
    """
    t = _col(term_months)
    expr = F.lit(TENOR_DAYS[0])
    for months, days in zip(TENOR_MONTHS[1:], TENOR_DAYS[1:]):
        expr = F.when(t >= months, F.lit(days)).otherwise(expr)
    return F.when(t.isNull(), F.lit(None).cast("int")).otherwise(expr).cast("int")


def bucket_tenor(term_months) -> Column:
    """Reporting tenor of a cohort term: <=4 -> 90, <=8 -> 180, <=14 -> 365,
    <=19 -> 548, <=25 -> 730, else 1095."""
    t = _col(term_months)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t <= 4, 90)
        .when(t <= 8, 180)
        .when(t <= 14, 365)
        .when(t <= 19, 548)
        .when(t <= 25, 730)
        .otherwise(1095)
        .cast("int")
    )


def segment_name(c) -> Column:
    m = F.create_map(*[x for k, v in SEGMENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _col(c).cast("int"))


def segment_code_of_name(c) -> Column:
    """Segment name to code; the inflow sub-segments svip and bvip are vip."""
    s = F.lower(F.trim(_col(c)))
    return (
        F.when(s == "mass", 0)
        .when(s == "priv", 1)
        .when(s.isin("vip", "svip", "bvip"), 2)
        .otherwise(F.lit(None))
        .cast("int")
    )

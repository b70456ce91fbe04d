"""Quality rules judged per document and per host.

Every document is measured with column functions only.  Rule failures are
summed per host, each host's failure rates are shrunk towards the rates of
all hosts with a beta prior fitted to the hosts themselves, and the host's
verdict is joined back to its documents.  A host with few documents is
therefore judged mostly by the prior, one with many by its own record.

Texts never move: what is shuffled is one row per host and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.session import cut_lineage

WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# A document fails a rule when the condition on its measures holds.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 20 * n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
BASE_RULES = ("few_words", "repeated_words")


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once.

    ``windows`` is an array of (hash, position) structs sorted by hash, so a
    repeated window has an equal neighbour.
    """
    repeated = F.transform(
        windows,
        lambda w, k: F.when(
            (w["hash"] == F.get(windows, k - 1)["hash"]) | (w["hash"] == F.get(windows, k + 1)["hash"]),
            w["at"],
        ),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        F.sort_array(F.array_compact(repeated)),
        start,
        lambda seen, at: F.struct(
            (at + WINDOW).alias("end"),
            (seen["words"] + at + WINDOW - F.greatest(seen["end"], at)).alias("words"),
        ),
        lambda seen: seen["words"],
    )


def _paired(hashes: str, apart: int) -> Column:
    """Hash of each element with the one ``apart`` places on."""
    n = F.size(hashes) - apart
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, apart + 1, n), lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, default all, as a struct) with the measures of the text.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty.  ``n_dup_lines`` counts lines holding a word that equal
    an earlier line; ``n_repeat_words`` counts words inside a window of eight
    words that occurs twice or more, its first occurrence included (windows
    are compared by 64-bit hash).
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    split = docs.select(
        kept.alias("row"),
        F.array_remove(F.split(body, WORD_BREAK), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BREAK_CHARS)) != "").alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform("words", lambda w: F.xxhash64(w))).alias("hashes"),
    )
    # Pairs of words, then pairs of pairs, then pairs of those: eight words.
    for apart in (1, 2, 4):
        hashed = hashed.withColumn("hashes", _paired("hashes", apart))
    sorted_windows = hashed.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    ).drop("hashes")
    repeated = F.when(F.col("windows").isNull(), 0).otherwise(_repeated_words(F.col("windows"))).cast("long")
    found = F.struct(*MEASURES, repeated.alias("n_repeat_words"))
    # Generated columns: a filter on them is not pushed below, where it would
    # compute the arrays again for every element.
    return sorted_windows.select("row", F.inline(F.array(found)))


def _host(host: str) -> Column:
    return F.coalesce(F.col(f"row.`{host}`").cast("string"), F.lit(""))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, and per rule the shrunken failure rate.

    The prior of a rule is the beta distribution whose mean and variance
    match the hosts' rates after taking off the variance that counting alone
    explains.  Where hosts differ by no more than that, every host gets the
    common rate.
    """
    counts = cut_lineage(
        measured.groupBy(_host(host).alias("host")).agg(
            F.count("*").alias("n_docs"),
            *[F.sum(F.expr(f"CAST({rule} AS LONG)")).alias(name) for name, rule in RULES.items()],
        )
    )
    moments = counts.agg(
        F.avg(1 / F.col("n_docs")).alias("inverse_size"),
        *[F.avg(F.col(r) / F.col("n_docs")).alias(f"{r}_mean") for r in RULES],
        *[F.var_pop(F.col(r) / F.col("n_docs")).alias(f"{r}_var") for r in RULES],
    ).first()
    rates = []
    for rule in RULES:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        spread = mean * (1 - mean)
        between = var - spread * (moments["inverse_size"] or 0.0)
        if between <= 0 or spread <= 0:
            rate = F.lit(mean)
        else:
            strength = max(spread / between - 1, 0.0)
            rate = (F.col(rule) + mean * strength) / (F.col("n_docs") + strength)
        rates.append(rate.alias(rule))
    return counts.select("host", "n_docs", *rates)


def judge(measured: DataFrame, host: str = "source", host_limit: float = 0.6) -> DataFrame:
    """``measured`` with ``base_failed``, ``host_rejected`` and ``kept``.

    A host is rejected when its shrunken failure rate of any rule is above
    ``host_limit``; a document is kept when it fails no rule itself and its
    host is not rejected.  Documents without a host are judged together as
    one host.  Repeated documents are judged alike and an empty table gives
    an empty result.

    ``measured`` is read twice, for the host table and for the result.
    """
    verdicts = host_rates(measured, host).select(
        "host", F.greatest(F.lit(0.0), *[F.col(r) for r in RULES]).alias("worst_rate")
    )
    failed = {name: F.expr(rule) for name, rule in RULES.items()}
    any_failed = F.greatest(F.lit(False), *failed.values())
    return (
        measured.withColumn("host", _host(host))
        .join(verdicts, "host", "left")
        .withColumn("base_failed", F.greatest(F.lit(False), *[failed[r] for r in BASE_RULES]))
        .withColumn("host_rejected", F.col("worst_rate") > host_limit)
        .withColumn("kept", ~any_failed & ~F.col("host_rejected"))
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    The texts are measured twice instead of being stored in between.
    """
    return judge(measure(docs, text), host).where("kept").select("row.*")

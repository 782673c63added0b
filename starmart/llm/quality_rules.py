"""Quality rules for documents, backed by evidence about the host they come from.

Each document is measured by built-in functions within its own row.  Rule failures are then summed
per host, and each host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so that a host with few documents is judged mildly.  Documents of a
host that is found to be junk are rejected along with those that fail the rules themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import attach_by_key, read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
# A host is junk when its shrunk failure rate reaches this, and is nearer to all than to the average.
MAX_HOST_FAILURE_RATE = 0.9

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    # Words in three-word windows that occur twice or more; windows are compared by 64-bit hash.
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def count(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
        repeated = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def of_windows(h: Column) -> Column:
        # Only texts with a repeated window need their windows sorted.
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), bound(ordered, count)).otherwise(F.lit(0))

    return bound(hashes, of_windows)


def measures(text: Column) -> Column:
    """A struct of the fields in ``MEASURES`` and ``n_lines``.

    Words are runs of characters other than space and the ASCII controls 9 to 13.  A NULL text has
    no words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x09-\x0D\x20]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    count = bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    rows = bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return bound(
        F.struct(count.alias("words"), rows.alias("lines")),
        lambda x: F.struct(
            x["words"]["n"].cast("long").alias("n_words"),
            _without(text, WHITE_SPACE).cast("long").alias("word_chars"),
            (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
            x["lines"]["repeated"].cast("long").alias("n_dup_lines"),
            x["words"]["repeated"].cast("long").alias("n_repeat_words"),
            x["lines"]["n"].cast("long").alias("n_lines"),
        ),
    )


def base_failed(q: Column) -> Column:
    """Too short, or made mostly of repeated wording."""
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def any_rule_failed(q: Column) -> Column:
    """The base rules, or too many symbols or repeated lines: what counts as evidence about a host."""
    symbols = q["n_symbols"] > MAX_SYMBOLS_PER_WORD * q["n_words"]
    return base_failed(q) | symbols | (q["n_dup_lines"] > MAX_DUPLICATE_LINE_SHARE * q["n_lines"])


def host_verdicts(judged: DataFrame, host_column: str, failed: Column) -> DataFrame:
    """``host, host_docs, host_failures, host_failure_rate, host_rejected``, one row per host.

    The prior's mean is the failure rate of all documents; its strength comes from how much the
    hosts' rates vary beyond chance (method of moments), between 2 and 10,000 documents.
    """
    hosts = judged.where(F.col(host_column).isNotNull()).groupBy(F.col(host_column).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.count(F.when(failed, 1)).alias("host_failures")
    )
    hosts = stored(hosts, "hosts")
    n, k = F.col("host_docs"), F.col("host_failures")
    docs, failures, count = hosts.agg(F.sum(n), F.sum(k), F.count(F.lit(1))).first()
    mean = failures / docs if docs else 0.0
    spread = hosts.agg(F.sum(n * F.pow(k / n - F.lit(mean), 2)) / docs if docs else F.lit(None)).first()[0] or 0.0
    within = mean * (1 - mean)
    between = spread - within * (count - 1) / docs if docs else 0.0
    strength = min(max(within / between - 1, 2.0), 10_000.0) if between > 0 else 10_000.0
    rate = (k + F.lit(mean * strength)) / (n + F.lit(strength))
    hosts = hosts.withColumn("host_failure_rate", rate)
    return hosts.withColumn("host_rejected", F.col("host_failure_rate") >= max(MAX_HOST_FAILURE_RATE, (1 + mean) / 2))


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """``<id>``, the measures, ``base_failed``, ``kept`` and the host's figures for every document.

    Rows without a host are judged by the rules alone.  Repeated rows, and rows without an id, are
    judged one by one; an empty table gives an empty result.
    """
    q = F.col("quality")
    measured = documents.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), measures(F.col(text_column)).alias("quality"))
    judged = measured.select(
        "id", "host", *[q[m].alias(m) for m in MEASURES], base_failed(q).alias("base_failed"), any_rule_failed(q).alias("any_failed")
    )
    judged = stored(judged, "measures")
    hosts = host_verdicts(judged, "host", F.col("any_failed"))
    with_host = attach_by_key(judged.where(F.col("host").isNotNull()), hosts.withColumn("rows", F.col("host_docs")), "host", "rows")
    out = with_host.unionByName(judged.where(F.col("host").isNull()), allowMissingColumns=True)
    kept = ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return out.select(
        F.col("id").alias(id_column), *MEASURES, "base_failed", kept.alias("kept"),
        F.col("host").alias(host_column), "host_docs", "host_failures", "host_failure_rate",
    )


def keep_good_documents(documents: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows of ``documents`` that pass, with their columns unchanged.

    Hosts are judged over all documents first; only rejected hosts take part in the second pass, so
    texts are never shuffled while those hosts are few.
    """
    q = measures(F.col(text_column))
    judged = documents.select(F.col(host_column).alias("host"), bound(q, any_rule_failed).alias("any_failed"))
    rejected = host_verdicts(judged, "host", F.col("any_failed")).where("host_rejected").select(F.col("host").alias("_host"))
    if rejected.limit(1).count():
        documents = documents.join(rejected, documents[host_column] == rejected["_host"], "left_anti")
    return documents.where(~bound(q, base_failed))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    return judge_documents(read_table(spark, source_dir, "documents"))

"""Quality rules for documents and for the hosts they come from, in built-in functions only.

Each text is measured and held against fixed rules.  The share of failing documents is then
estimated for each host.  A host with few documents says little by itself, so its share is
shrunk towards the corpus: the hosts' shares are taken as draws from a beta distribution
whose mean and spread come from all hosts, and each host's estimate is the mean of its
posterior.  Documents of a host that mostly fails are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.common import checkpointed

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def text_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Measure every text: one row per input row with its id and host.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, the
    lines with a word that equal an earlier line; ``n_repeat_words``, the words inside
    5-word windows that occur twice or more in the text, the first occurrence included.

    Repeated windows are found within the row: the 64-bit hash of each window gives its low
    bits to the window's position, so that one sort of plain numbers brings equal windows
    side by side; full hashes are compared before a pair counts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = (
        docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), text.alias("t"))
        .withColumn("words", F.split(F.btrim("t", F.lit(SPACES)), SPACE_RUN))
        .withColumn("n", F.when(F.btrim("t", F.lit(SPACES)) == "", 0).otherwise(F.size("words")))
        .withColumn(
            "hashes",
            F.expr(
                f"CASE WHEN n >= {WINDOW} THEN transform(sequence(1, n - {WINDOW - 1}),"
                f" i -> xxhash64(slice(words, i, {WINDOW}))) ELSE CAST(array() AS array<bigint>) END"
            ),
        )
        .withColumn("bits", F.length(F.bin("n")))
        .withColumn(
            "keys",
            F.expr("sort_array(transform(hashes, (h, i) -> (shiftleft(shiftright(h, bits), bits) | CAST(i AS bigint))))"),
        )
        .withColumn("places", F.expr("transform(keys, k -> CAST(k & (shiftleft(1L, bits) - 1) AS int))"))
        .withColumn(
            "repeated",
            F.expr(
                "sort_array(filter(places, (p, i) ->"
                " (i > 0 AND hashes[p] = hashes[places[greatest(i - 1, 0)]])"
                " OR (i < size(places) - 1 AND hashes[p] = hashes[places[least(i + 1, size(places) - 1)]])))"
            ),
        )
    )
    lines = F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    covered = F.expr(
        "aggregate(repeated, named_struct('words', 0L, 'upto', 0),"
        f" (a, p) -> named_struct('words', a.words + p + {WINDOW} - greatest(p, a.upto), 'upto', p + {WINDOW}),"
        " a -> a.words)"
    )
    return measured.select(
        F.col("id").alias(id_col),
        F.col("host").alias(host_col),
        F.col("n").cast("long").alias("n_words"),
        F.when(F.col("n") == 0, 0).otherwise(F.length(F.array_join("words", ""))).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.regexp_replace("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def host_failure_rates(assessed: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """Per host: its documents, its failures and the shrunk failure rate.

    The beta prior is fitted to the hosts by the method of moments.  Hosts also differ by chance,
    the more so the fewer documents they have.  Pairs of documents of one host show how far hosts
    differ beyond that.  This spread is taken to be no less than its standard error, so that
    hosts that differ by chance alone get a strong prior, but one that many documents overrule.
    When no host has two documents, each keeps its own share.
    """
    hosts = assessed.filter(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed_col).cast("long")).alias("n_failed")
    )
    n, failed = F.col("n_docs"), F.col("n_failed")
    mean = hosts.agg(F.avg(failed / n)).first()[0] or 0.0
    # On average over chance, this is the square of the distance between a host's true rate and the mean.
    apart = F.when(n > 1, failed * (failed - 1) / (n * (n - 1)) - 2 * mean * failed / n + mean**2)
    fit = hosts.agg(F.avg(apart).alias("spread"), (F.stddev_pop(apart) / F.sqrt(F.count(apart))).alias("error")).first()
    spread = 1.0 if fit["spread"] is None else max(fit["spread"], fit["error"])
    chance = max(mean * (1 - mean) - spread, 0.0)
    # The posterior mean for a prior worth chance / spread documents.
    shrunk = (failed * spread + mean * chance) / (n * spread + chance) if chance else failed / n
    return hosts.withColumn("failure_rate", shrunk)


def assess(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_host_failure: float = 0.5,
) -> DataFrame:
    """Features, verdict of the base rules and final verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    in repeated windows.  ``kept``: passes the base rules, and its host's shrunk failure rate is
    at most ``max_host_failure``.  A document without a host is judged by the base rules alone.
    Repeated rows are each judged, and each counts for its host.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    assessed = checkpointed(text_features(docs, id_col, text_col, host_col).withColumn("base_failed", failed))
    hosts = host_failure_rates(assessed, host_col, "base_failed").select(host_col, "failure_rate")
    return assessed.join(hosts, host_col, "left").select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= max_host_failure)).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )

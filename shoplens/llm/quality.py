"""Quality rules for documents and for the hosts that they come from.

Each document is measured and held against fixed rules.  A host's share of
failing documents is shrunk towards that of all hosts with a beta prior fitted
to the hosts themselves, so a host with few documents isn't judged by chance.
Hosts whose shrunk share is too high lose all their documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.tables import read_table, small_side
from shoplens.llm.word_hashes import WHITE_SPACE, covered_words, window_hashes, word_hashes
from shoplens.session import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
#: Most per cent of a document's words that may stand in repeated windows.
MAX_REPEAT_PERCENT = 30
#: A host is given up when its shrunk share of failing documents is above this.
MAX_HOST_FAILURE = 0.5
#: Likeness within hosts is judged as if so many more documents had shown none; it matters only for few documents.
#: A host's rate is always shrunk as if it had a few more documents of the usual rate.
UNLIKE_DOCS, LEAST_WEIGHT = 20, 3

_SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that continue a character.
_NOT_COUNTED = WHITE_SPACE + bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    data = (text or "").encode()
    words = word_hashes(data)
    _, place, counts = np.unique(window_hashes(words, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    repeated = covered_words(np.flatnonzero(counts[place] > 1), REPEAT_WINDOW, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, _NOT_COUNTED)),
            len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum()))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """:func:`measure_text` as columns; NULL and empty texts measure 0 throughout."""
    return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES)


def fails_rules(measures: str) -> Column:
    """Whether a document is too short or repeats itself too much."""
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def failing_hosts(judged: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The hosts to give up, as ``host, n_docs, failure_rate``.

    ``judged`` has a row per document with ``host`` and ``base_failed``.  The
    prior has the documents' overall failure rate, and a weight that follows from
    how much more alike the documents of one host are than those of different
    ones.  Documents without a host count for none.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    docs, failed, more = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_docs") - 1)).first()
    mean = (failed or 0) / (docs or 1)
    n, bad = F.col("n_docs"), F.col("n_failed")
    # The products of two different documents' deviations from the mean, summed over all pairs of a host.
    pairs = F.pow(bad - n * mean, F.lit(2)) - bad * (1 - mean) ** 2 - (n - bad) * mean ** 2
    together = hosts.agg(F.sum(pairs / n)).first()[0] or 0.0
    alike = together / (mean * (1 - mean)) / (more + UNLIKE_DOCS) if 0 < mean < 1 else 0.0
    weight = max(1 / max(alike, 1e-6) - 1, LEAST_WEIGHT)
    return hosts.select("host", "n_docs", ((F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight))
                        .alias("failure_rate")).where(F.col("failure_rate") > max_failure)


def keep_good_documents(docs: DataFrame, *, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without the documents that fail the rules or come from a failing host.

    All columns stay as they are.  NULL and empty texts fail for want of words,
    documents without a host are judged by themselves, and repeated rows alike.
    """
    judged = materialize(
        docs.select(F.struct("*").alias("document"), F.col(host_col).alias("host"),
                    text_measures(text_col).alias("measures"))
        .select("document", "host", fails_rules("measures").alias("base_failed")), "quality")
    hosts = materialize(failing_hosts(judged).select("host"), "failing-hosts")
    return (judged.where("not base_failed").join(small_side(hosts, hosts.count()), "host", "left_anti")
            .select("document.*"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the rules, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    judged = materialize(docs.select("doc_id", F.col("source").alias("host"), text_measures("text").alias("measures"))
                         .select("doc_id", "host", "measures.*", fails_rules("measures").alias("base_failed")),
                         "quality")
    hosts = materialize(failing_hosts(judged).select("host", F.lit(True).alias("host_failed")), "failing-hosts")
    return judged.join(small_side(hosts, hosts.count()), "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept"))

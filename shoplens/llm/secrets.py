"""Find credentials in texts.

Three patterns find assignments, access keys and long hexadecimal strings.
Further strings are judged by their randomness: a window slides over each
candidate and keeps the count of every character, from which the window's
Shannon entropy follows.  What each kind of string must reach depends on its
characters, and known harmless forms are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table

#: Kinds in the order in which spans at the same place are listed: pattern, group measured, shortest length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "entropy"]
#: Strings worth a closer look: long, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that a window must reach: hexadecimal strings, one case with digits, and mixed ones.
#: 99 in 100 random windows of each kind do.
LEAST_ENTROPY = [(r"^[0-9a-fA-F]+$", 2.88), (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.38), (r"", 3.64)]
#: Harmless: UUIDs, dates, words joined by marks, and placeholders of up to 100 characters.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
           r"|^[A-Za-z]++(?:[-_/=+](?:[A-Za-z]++|[0-9]++))++$|^(?=.{1,100}$)(?i).*(?:example|placeholder|dummy|xxxx)")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPAN = "array<struct<start: int, order: int, end: int, match: string>>"


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, with their places in characters.

    Matches whose ``group`` is shorter than ``least`` characters are found and then dropped.
    """
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
                           F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))

    def step(state: Column, found: Column) -> Column:
        begin = state["end"] + F.length(found["gap"])
        end = begin + F.coalesce(F.length(found["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"),
                        found["match"].alias("match"))
        return F.struct(end.alias("end"), F.when(F.length(found["part"]) >= least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(matches, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of ``text``.

    The counts are kept from window to window: one character enters and one leaves.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    symbols = F.transform(F.slice(F.split(text, ""), F.lit(1), F.length(text)), lambda c: F.instr(F.lit(_ALPHABET), c))
    # A symbol leaves the window when as many others have entered; before that nothing does, written as 0.
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), window), symbols), F.lit(1), F.length(text))

    def change(counts: Column, symbol: Column, by: int) -> Column:
        """What the sum of n log2 n over the counts n gains when the symbol's count changes."""
        count = F.get(counts, symbol - 1)
        return F.get(weights, count + by) - F.get(weights, count)

    def step(state: Column, moved: Column) -> Column:
        enters, leaves = moved["enters"], moved["leaves"]
        counts = F.transform(state["counts"], lambda n, i: n + (i == enters - 1).cast("int") - (i == leaves - 1).cast("int"))
        total = state["total"] + F.when(enters == leaves, 0.0).otherwise(
            change(state["counts"], enters, 1) + F.when(leaves > 0, change(state["counts"], leaves, -1)).otherwise(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), (state["size"] + 1).alias("size"),
                        F.when(state["size"] + 1 < window, F.lit(None)).otherwise(F.least(state["lowest"], total))
                        .alias("lowest"))

    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("size"), F.lit(None).cast("double").alias("lowest"))
    # The smaller that sum, the higher is the window's entropy.
    return F.aggregate(F.arrays_zip(symbols.alias("enters"), leaving.alias("leaves")), start, step,
                       lambda state: F.coalesce(F.lit(math.log2(window)) - state["lowest"] / window, F.lit(0.0)))


def looks_random(text: Column) -> Column:
    """Whether a candidate string is no known harmless form and has a random enough window."""
    least = F.lit(LEAST_ENTROPY[-1][1])
    for pattern, bits in reversed(LEAST_ENTROPY[:-1]):
        least = F.when(text.rlike(pattern), bits).otherwise(least)
    return ~text.rlike(ALLOWED) & (highest_entropy(text) >= least)


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, base, found``: the spans of the patterns, and with them the random strings.

    A span has ``start``, ``end`` (exclusive, in characters), ``order`` (its
    kind's place in ``KINDS``) and ``match``.  Random strings that overlap a
    pattern's span are not listed again.  NULL and empty texts have no spans;
    texts and the strings in them may be of any length; rows without an id and repeated rows are scanned like any other.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = rows.select("doc_id", *[find_spans(text, kind, *rule).alias(kind) for kind, rule in PATTERNS.items()],
                        find_spans(text, "entropy", CANDIDATE).alias("entropy"))
    merged = spans.select("doc_id", F.array_sort(F.concat(*PATTERNS)).alias("base"), "entropy")
    random = F.filter("entropy", lambda span: ~F.exists(
        "base", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
        & looks_random(span["match"]))
    return merged.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("found"))


def mask_secrets(text: Column, found: Column, mask: str = "<secret>") -> Column:
    """``text`` with every found string replaced."""
    return F.aggregate(found, text, lambda done, span: F.replace(done, span["match"], F.lit(mask)))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["order"]), span["start"], span["end"])))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials of every document: how many of each kind, and where they stand."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda span: span["order"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("found").alias("spans"))

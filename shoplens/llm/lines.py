"""Drop lines that repeat an earlier line, exactly or but for one word.

Equal lines are found by their hash.  For lines that differ by one word, each
line stands for all its variants with one word taken out: two lines have a
variant in common exactly when one word was changed, added or removed.  Only
lines that share their first or last words with another line are varied, as one
edit cannot touch both ends.  Of lines that are near each other the earliest
stays, and only a line that stays takes others out.

Text without spaces has no words to vary.  Its characters take their place.

All steps are built-in DataFrame functions.  The variants of very long lines are
hashed by running totals over the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, small_side
from shoplens.session import materialize

#: Shorter lines, such as headings and list marks, are one word apart by chance; only equal ones repeat each other.
LEAST_WORDS = 8
#: Fewer words than that are compared by character if they are so long on average.
UNSPACED_CHARS = 15
#: Lines of more words, or characters, are varied by running totals; hashing every variant by itself takes the square of that.
LONG_UNITS = 4096
_SPACES = "\t\u00a0\u3000"


def split_lines(docs: DataFrame) -> DataFrame:
    """The lines of all texts as ``doc_id, line_no, line``."""
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def with_units(lines: DataFrame, least_words: int) -> DataFrame:
    """``lines`` with ``units``, the line as it is compared, and their number ``n_words``.

    The units are words, or single characters where there are hardly any spaces; one space parts them.
    """
    def count(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1

    spaced = F.translate("line", _SPACES, " " * len(_SPACES))
    unspaced = ((count(spaced) < least_words) & (F.length("line") >= least_words)
                & (F.length("line") >= UNSPACED_CHARS * count(spaced)))
    others = F.when(unspaced, F.regexp_replace(spaced, "(?<=.)(?=.)", " ")).otherwise(spaced)
    # Most lines have enough words between spaces and are taken as they are.
    plain = count(F.col("line")) >= least_words
    return lines.withColumns({"units": F.when(plain, F.col("line")).otherwise(others),
                              "n_words": F.when(plain, count(F.col("line"))).otherwise(count(others))})


def end_keys() -> Column:
    """Hashes of a line's first and last words.

    The number of words taken is a power of two below half the line's, so that
    lines that differ by a word take as many.  Where one word more doubles the
    number, the longer line has the keys of the shorter one too.
    """
    def half(words: Column) -> Column:
        return F.pow(F.lit(2), F.floor(F.log2((words - 1) / 2))).cast("int")

    sizes = F.array_distinct(F.array(half(F.col("n_words")), half(F.col("n_words") - 1)))
    return F.flatten(F.transform(sizes, lambda size: F.array(
        F.xxhash64(F.lit("first"), F.call_function("substring_index", F.col("units"), F.lit(" "), size)),
        F.xxhash64(F.lit("last"), F.call_function("substring_index", F.col("units"), F.lit(" "), -size)))))


def one_edit_apart(left: str, right: str) -> Column:
    """Whether two arrays of words differ by at most one word changed, added or removed."""
    def common(a: Column, b: Column) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b)))

    a, b = F.col(left), F.col(right)
    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


#: Lines with a variant in common are near each other if their kinds of it fit together.
_FITTING = {"changed": "changed", "whole": "shorter", "shorter": "whole"}


def _fitting(name: str) -> Column:
    """For a row's ``kind`` of a variant, the column ``name`` of the kind that fits it."""
    return F.coalesce(*[F.when(F.col("kind") == kind, F.col(f"{other}_{name}")) for kind, other in _FITTING.items()])


def _earliest(rows: DataFrame, **conditions: str) -> DataFrame:
    """Per variant the earliest place of each kind among the rows that fulfil each named condition."""
    return rows.groupBy("variant").agg(*[
        F.min(F.expr(f"if(kind = '{kind}' and {condition}, place, null)")).alias(f"{kind}_{name}")
        for kind in _FITTING for name, condition in conditions.items()])


def resolve_near_lines(members: DataFrame) -> DataFrame:
    """Decide in the order of places which lines stay; the others as ``place, kept``.

    ``members`` has the ``place, kind, variant`` of all lines that share one.  In
    each round lines stay that no undecided line before them is near to, and those
    near to them go.  The rounds follow the longest chain of near lines.
    """
    members = materialize(members.withColumn("stays", F.lit(None).cast("boolean")), "near-members")
    while not members.where("stays is null").isEmpty():
        before = _earliest(members, kept="stays", left="stays is null")
        decided = (members.where("stays is null").join(before, "variant")
                   .groupBy("place").agg(F.min(_fitting("kept")).alias("kept"), F.min(_fitting("left")).alias("left"))
                   .select("place", F.when(F.col("kept").isNotNull(), False).when(
                       F.col("left").isNull() | (F.col("left") >= F.col("place")), True).alias("decided")))
        members = materialize(members.join(decided, "place", "left").select(
            "place", "kind", "variant", F.coalesce("stays", "decided").alias("stays")), "near-members")
    return (members.where("not stays").join(_earliest(members, kept="stays"), "variant")
            .groupBy("place").agg(F.min(_fitting("kept")).alias("kept")))


def vary_long_lines(lines: DataFrame) -> DataFrame:
    """The variants of ``lines`` (``place, units``) as ``place, kind, variant``, in time that grows with their length.

    A line's hash combines one of each unit and its position by exclusive or, so a unit can be taken
    out of it again.  Without the unit's place, the units after it are hashed one position earlier.
    """
    line = Window.partitionBy("place", "line")
    before = line.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = (lines.select("place", F.xxhash64("units").alias("line"), F.posexplode(F.split("units", " ")).alias("position", "unit"))
             .select("place", "line", "position", F.xxhash64("position", "unit").alias("here"),
                     F.xxhash64(F.col("position") - 1, "unit").alias("earlier")))
    hashed = units.select(
        "place", "position", "here", F.bit_xor("here").over(line).alias("all"),
        F.bit_xor("here").over(before).bitwiseXOR(F.col("here")).alias("first"),
        F.bit_xor("earlier").over(line).bitwiseXOR(F.bit_xor("earlier").over(before)).alias("rest"))
    return hashed.select(
        "place", F.xxhash64("position", F.col("all").bitwiseXOR(F.col("here"))).alias("changed"),
        F.col("first").bitwiseXOR(F.col("rest")).alias("shorter"), F.when(F.col("position") == 0, F.col("all")).alias("whole"),
    ).unpivot("place", ["changed", "shorter", "whole"], "kind", "variant").where("variant is not null")


def near_lines(docs: DataFrame, firsts: DataFrame, least_words: int) -> DataFrame:
    """First occurrences that are one word apart from an earlier one that stays, as ``place, kept``."""
    ends = firsts.select("place", F.explode("ends").alias("end"))
    shared = materialize(ends.groupBy("end").count().where("count > 1").select("end"), "shared-ends")
    alike = materialize(ends.join(small_side(shared, shared.count()), "end").select("place.*").distinct(), "alike-lines")
    # Only the documents with such lines, and of them only these lines, are read on.
    lines = materialize(
        with_units(split_lines(docs).join(small_side(alike, alike.count()), ["doc_id", "line_no"]), least_words)
        .select(F.struct("doc_id", "line_no").alias("place"), "units", "n_words").distinct(), "varied-lines")

    def words(count: Column) -> Column:
        """So many of the line's first words, or of its last if negative."""
        return F.call_function("substring_index", F.col("units"), F.lit(" "), count)

    place = F.col("position")
    before, after = words(place - 1), words(place - F.col("n_words"))
    shorter = F.when(place == 1, after).when(place == F.col("n_words"), before).otherwise(F.concat_ws(" ", before, after))
    # Lines of one word more than the bound are varied both ways, so they meet those on either side of it.
    short = lines.where(F.col("n_words") <= LONG_UNITS + 1)
    variants = materialize(
        short.withColumn("position", F.explode(F.sequence(F.lit(1), F.col("n_words"))))
        .select("place", F.xxhash64(shorter).alias("shorter"), F.xxhash64(before, after).alias("changed"))
        .unpivot("place", ["shorter", "changed"], "kind", "variant")
        .union(short.select("place", F.lit("whole"), F.xxhash64("units")))
        .union(vary_long_lines(lines.where(F.col("n_words") > LONG_UNITS))), "line-variants")
    # Counted first, so a variant of very many lines is a few rows until the few shared ones are joined back.
    kinds = [F.count_if(F.col("kind") == kind).alias(kind) for kind in _FITTING]
    common = materialize(variants.groupBy("variant").agg(*kinds).where("changed > 1 or (whole > 0 and shorter > 0)")
                         .select("variant"), "shared-variants")
    pairs = resolve_near_lines(variants.join(small_side(common, common.count()), "variant").select("place", "kind", "variant"))
    split = lines.select("place", F.split("units", " ").alias("words"))
    kept_words = split.select(F.col("place").alias("kept"), F.col("words").alias("kept_words"))
    return (pairs.join(split, "place").join(kept_words, "kept").where(one_edit_apart("words", "kept_words"))
            .select("place", "kept"))


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines that repeat an earlier one, as ``doc_id, line_no, kept_doc_id, kept_line_no, exact``.

    Lines count from 0 and are ordered by document id, then number.  A line
    repeats an earlier one that stays when they are equal, or when both have
    ``least_words`` words or more and are one word apart; the earliest such line
    is named.  Long lines of few words, as in text without spaces, are compared by
    character.  Blank lines repeat nothing.
    Documents without an id or text have no lines here, rows with the same id do
    not repeat each other's lines of the same number, texts may be of any length,
    and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = materialize(with_units(split_lines(docs).where(F.col("line").rlike(r"\S")), least_words)
                        .select(F.struct("doc_id", "line_no").alias("place"), F.xxhash64("line").alias("hash"),
                                F.when(F.col("n_words") >= least_words, end_keys()).alias("ends")), "lines")
    firsts = materialize(lines.groupBy("hash").agg(F.min("place").alias("kept"), F.max("place").alias("last"),
                                                   F.any_value("ends").alias("ends")), "first-lines")
    near = materialize(near_lines(docs, firsts.select(F.col("kept").alias("place"), "ends"), least_words), "near-lines")
    small = small_side(near, near.count()).toDF("near_place", "near_kept")
    # A line equal to one that goes repeats the line that takes it out.
    exact = (lines.join(firsts.where("last > kept").select("hash", "kept"), "hash").where("place > kept")
             .join(small, F.col("kept") == F.col("near_place"), "left")
             .select("place", F.coalesce("near_kept", "kept").alias("kept"), F.col("near_kept").isNull().alias("exact")))
    return exact.union(near.select("place", "kept", F.lit(False))).select(
        "place.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "exact")


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        **options: int) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, without documents that lose every line.

    All other columns stay as they are, and so do documents without repeated lines.
    """
    gone = (repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    left = F.filter(F.split("text", "\n"), lambda _, number: ~F.array_contains("gone", number))
    joined = rows.join(gone, "doc_id", "left").withColumn(
        "text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    return (joined.where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
            .select(F.col("document").withField(f"`{text_col}`", F.col("text")).alias("document")).select("document.*"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that an earlier document or line has already, with the one to keep."""
    return repeated_lines(read_table(spark, data_dir, "documents"))

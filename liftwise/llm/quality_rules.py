"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs reject whole languages and sources whose texts merely look
different. Here every document is measured, quantile sketches of the measures
are kept per language and source, and a document is rejected when it lies far
outside what is usual in its own group. Sketches merge, so those of small groups
are replaced by their language's, and a language's by all documents'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus, shared_folder, stored

SPACES = r"[ \t\n\x0B\f\r]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# The range ends this many distances between median and upper quartile above the
# quartile: six standard deviations for normally distributed measures.
REACH = 8

# Measure, and how far above the usual range it may lie in any group. The slack
# keeps groups without any spread from rejecting the first document that differs.
SLACK = {
    "word_length": 4.0,
    "symbols_per_word": 0.1,
    "repeated_lines_per_word": 0.05,
    "repeated_share": 0.15,
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas read it for every element."""
    return F.transform(F.array(value), use)[0]


def covered_words(grams: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more in ``grams``."""
    def repeated_places(ordered: Column) -> Column:
        again = F.filter(ordered, lambda g, i: (g.gram == F.get(ordered, i - 1).gram)
                         | (g.gram == F.get(ordered, i + 1).gram))
        return F.sort_array(F.transform(again, lambda g: g.place))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p,
                                                                                 F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
    return bound(bound(ordered, repeated_places), covered)


def measured(documents: DataFrame, carry: list[str]) -> DataFrame:
    """``document`` (the carried columns), lang, source, the counted measures and base_failed."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    grams = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    text = (documents.select(F.struct(*carry).alias("document"), "lang", "source",
                             F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", F.array_remove(F.split("text", SPACES), "")))
    counted = text.select(
        "document", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        F.coalesce(bound(grams, lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), covered_words(own))),
                   F.lit(0)).cast("long").alias("n_repeat_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def usual_ranges(rows: DataFrame, min_documents: int) -> DataFrame:
    """Per language and source, the highest value of each measure that is not far outside the usual range."""
    by_group = rows.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *(F.kll_sketch_agg_double(name).alias(name) for name in SLACK))

    def merged(*keys: str) -> DataFrame:
        return by_group.groupBy(*keys).agg(
            F.sum("documents").alias("documents"), *(F.kll_merge_agg_double(name).alias(name) for name in SLACK))

    def highest(name: str) -> Column:
        usual, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.5, 0.75))
        return high + REACH * (high - usual) + SLACK[name]

    enough = F.col("documents") >= min_documents
    overall = merged().where("documents > 0").select(*map(highest, SLACK)).first() or [None] * len(SLACK)
    of_language = merged("lang").where(enough).select(
        F.col("lang").alias("known_lang"), *(highest(name).alias(f"lang_{name}") for name in SLACK))
    own = by_group.select("lang", "source", *(F.when(enough, highest(name)).alias(f"own_{name}") for name in SLACK))
    return own.join(of_language, F.col("lang").eqNullSafe(F.col("known_lang")), "left").select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *(F.coalesce(f"own_{name}", f"lang_{name}", F.lit(most)).alias(f"most_{name}")
          for name, most in zip(SLACK, overall)))


def apply_quality_rules(documents: DataFrame, folder: str, carry: list[str] | None = None,
                        min_documents: int = 200) -> DataFrame:
    """``document`` (the columns named by ``carry``, or all), its measures, base_failed and kept.

    Words are runs of characters other than white space. A document fails the
    base rules with fewer than 10 words, or if more than a fifth of its words
    lie in five-word windows that occur twice or more in it. Of the others those
    are kept whose measures stay within their group's usual range, which junk does
    not widen as long as it is less than a quarter of the group; groups of
    fewer than ``min_documents`` documents use their language's range, and small
    languages that of all documents. A null text has no words, null languages
    and sources form groups of their own, and repeated rows each get a row. The
    measures are written to ``folder`` once.
    """
    rows = measured(documents, carry or documents.columns)
    rows = stored(rows, folder, "measured").withColumns({
        "word_length": F.try_divide(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": F.try_divide(F.col("n_symbols"), F.col("n_words")),
        "repeated_lines_per_word": F.try_divide(F.col("n_dup_lines"), F.col("n_words")),
        "repeated_share": F.try_divide(F.col("n_repeat_words"), F.col("n_words"))})
    ranges = usual_ranges(rows.where(~F.col("base_failed")), min_documents)
    usual = F.lit(True)
    for name in SLACK:
        usual &= F.col(name) <= F.col(f"most_{name}")
    joined = rows.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_quality_rules(read_corpus(spark, sf_dir, "documents"), shared_folder(spark, "quality_rules"),
                                 carry=["doc_id"])
    return judged.select("document.doc_id", *judged.columns[1:])

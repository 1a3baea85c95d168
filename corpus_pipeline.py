"""From raw documents to a training mixture, stage by stage.

Each stage takes the documents that its predecessor kept and decides on all of
them. Stages are written and read again, so each one starts from files. A null
text has no words and goes in the first stage, nulls in other columns are values
like any other, and of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.decontamination import contaminated
from liftwise.llm.jaccard_join import near_duplicates
from liftwise.llm.languages import UNKNOWN, identify_languages
from liftwise.llm.mixing import TARGETS, labelled_kinds, mix_to_targets
from liftwise.llm.quality_rules import apply_quality_rules
from liftwise.llm.rejection import identity, with_identity, without
from liftwise.llm.tables import read_corpus, shared_folder, stored

# A text in which no language has written this share is a jumble.
LEAST_LANGUAGE_SHARE = 0.35


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    folder = shared_folder(spark, "quality_rules")
    judged = apply_quality_rules(with_identity(docs, "lang", "source"), folder, carry=["doc_id"])
    return without(docs, stored(judged.where("not kept").select("document.doc_id"), folder, "rejected"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly written in a known language."""
    found = identify_languages(with_identity(docs), docs)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SHARE))
    return without(docs, stored(rejected.select("doc_id"), shared_folder(spark, "languages"), "rejected"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of documents that share doc_id and text, too, one stays.
    """
    folder = shared_folder(spark, "jaccard_join")
    found = stored(near_duplicates(with_identity(docs), folder), folder, "classes")
    first = F.col("doc_id").eqNullSafe(F.col("class_id"))
    copies = found.where(~first).select("doc_id")
    repeated = found.where(first & (F.col("n_links") > 0)).groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return without(docs, copies)
    named = docs.join(repeated.withColumnRenamed("doc_id", "repeated_document"),
                      identity().eqNullSafe(F.col("repeated_document")), "left_semi")
    return without(docs, copies.unionByName(repeated)).unionByName(named.dropDuplicates(["doc_id", "text"]))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = contaminated(with_identity(docs), read_corpus(spark, sf_dir, "benchmark"))
    return without(docs, stored(found.select("doc_id"), shared_folder(spark, "decontamination"), "found"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with n_words, posterior and rate: how often to use each, so that kinds of text have their target shares.

    Columns of the documents with one of these names are replaced.
    """
    labelled = labelled_kinds(docs, read_corpus(spark, sf_dir, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    rates = mix_to_targets(whole, labelled, TARGETS, shared_folder(spark, "mixing"))
    new = [name for name in rates.columns if name != "doc_id"]
    return rates.select(*(F.col("doc_id")[name].alias(name) for name in docs.columns if name not in new), *new)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_test_items),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` that pass all stages, with all their columns and the rate at which to use each.

    Each stage's result is kept in the shared folder.
    """
    folder = shared_folder(spark, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs

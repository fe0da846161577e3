"""Prepares a corpus for training a language model, in stages.

Each stage works on the documents that the one before it kept.  Its result is
written as Parquet and read again, so a stage that fails can be repeated alone.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.llm.common import held_out, read_table, settled, staged
from kinroll.llm.neardup import near_duplicate_classes
from kinroll.llm.packing import pack_documents, tokenizer_definition
from kinroll.llm.personal import learn_skip_chain, redact
from kinroll.llm.suffixes import without_repeated_strings
from kinroll.llm.toxicity import learn_toxicity, without_toxic


# Holds the columns that a document came with, but for the text, so that the stages may add any others.
GIVEN = "given"


def _given(docs: DataFrame):
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias(GIVEN)


def _returned(docs: DataFrame, columns: list[str], changed: bool = True) -> DataFrame:
    """The documents with the ``columns`` that they came with; ``n_chars``, where there is one, follows a changed text."""
    kinds = docs.schema[GIVEN].dataType

    def column(name: str):
        if name == "text":
            return F.col("text")
        if name == "n_chars" and changed:
            return F.length("text").cast(kinds[name].dataType).alias(name)
        return F.col(f"{GIVEN}.`{name}`").alias(name)

    return docs.select(*map(column, columns))


def _own_key():
    """A key from a document's id and text, larger than usual ids."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``given``, with its ``text`` and a ``doc_id`` that no other text has.

    That is a key of its own for a text without an id or with one that occurs again.
    ``again`` marks these documents.
    """
    repeated = staged(docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("repeated")).agg(
        F.count("*").alias("n")).where("n > 1").select("repeated"), "repeated_ids")
    again = F.col("doc_id").isNull() | F.col("repeated").isNotNull()
    return docs.select(_given(docs), "doc_id", "text").join(
        repeated, F.col("doc_id") == F.col("repeated"), "left").select(
        GIVEN, F.when(again, _own_key()).otherwise(F.col("doc_id").cast("long")).alias("doc_id"), "text", again.alias("again"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return _returned(without_toxic(docs.select(_given(docs), "text"), model), docs.columns, changed=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, once.

    Texts without an id of their own come after those that have one.
    """
    keyed = _keyed(docs)
    kept = settled(lambda: near_duplicate_classes(keyed.select("doc_id", "text")).where("doc_id = class_id").select(
        "doc_id").distinct(), "kept_ids")
    left = keyed.join(kept, "doc_id", "left_semi")
    # Only rows that repeat both id and text still share a key.
    once = left.where("again").dropDuplicates(["doc_id"])
    return _returned(left.where("NOT again").unionByName(once), docs.columns, changed=False)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that an earlier document holds too; drop documents of which nothing is left.

    Documents that were blank before stay.
    """
    marked = docs.select(_given(docs), F.coalesce(F.col("doc_id").cast("long"), _own_key()).alias("doc_id"),
                         "text", (F.trim(F.coalesce("text", F.lit(""))) == "").alias("blank"))
    left = without_repeated_strings(marked).where(F.col("blank") | (F.trim("text") != ""))
    return _returned(left, docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _returned(redact(docs.select(_given(docs), "text"), learn_skip_chain(docs)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences.

    A document without an id is packed under a key made from its text.
    """
    return pack_documents(docs.select(F.coalesce(F.col("doc_id").cast("long"), _own_key()).alias("doc_id"), "text"),
                          tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(partial(stage, spark, docs, sf_dir), name)
    return docs

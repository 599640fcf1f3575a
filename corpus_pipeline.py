"""From raw documents to token ids for training.

Five stages run one after the other, each over all rows that the one before kept: drop
documents of poor quality, drop toxic ones, keep one of each group of near-equal ones,
mix the sources to their target weights, and encode the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import read_ranks, with_round_trip
from blotter.llm.compression import with_quality
from blotter.llm.jaccard import near_duplicates
from blotter.llm.mixing import mixed, with_repetitions, word_count
from blotter.llm.queries import RANK_FILE, tokenizer_file, toxicity_model
from blotter.llm.storage import unused_name, written
from blotter.llm.toxicity import with_toxicity
from blotter.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the base rules and the compression bands."""
    verdict = unused_name(docs, "quality")
    return with_quality(docs, into=verdict).filter(F.col(f"{verdict}.kept")).drop(verdict)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier of ``folder``'s labels takes for clean."""
    score = unused_name(docs, "toxicity")
    scored = with_toxicity(docs, toxicity_model(spark, folder), into=score)
    return scored.filter(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; a repeated row counts once.

    Rows are grouped by a hash of text and id, so different texts under one id all stay, and
    so does a text without an id unless its group has one with an id.  A text without a word
    is a duplicate of none but those under its own id.
    """
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text", "doc_id"))
    groups = near_duplicates(keyed, key=key).select(F.col(key).alias("key"), "component_id").distinct()
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    texts = keyed.groupBy(F.col(key).alias("key"), F.when(~has_words, F.col("doc_id")).alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))).alias("first")
    )
    kept = (
        texts.join(groups, "key")
        .groupBy("component_id", "alone")
        .agg(F.min(F.struct("first", "key")).alias("head"))
        .select(F.col("head.first.id").alias("kept_id"), F.col("head.key").alias("kept_key"))
    )
    same = (F.col(f"d.{key}") == F.col("k.kept_key")) & F.col("d.doc_id").eqNullSafe(F.col("k.kept_id"))
    found = keyed.alias("d").join(kept.alias("k"), same, "left_semi")
    return found.dropDuplicates(["doc_id", key]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of all words."""
    size, mix = unused_name(docs, "size"), unused_name(docs, "mix")
    sized = docs.withColumn(size, word_count(F.col("text")))
    return mixed(with_repetitions(sized, key="doc_id", size=size, into=mix), into=mix).drop(size)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = unused_name(docs, "tokens")
    coded = with_round_trip(docs, read_ranks(tokenizer_file(RANK_FILE)), into=tokens)
    exact = F.col(f"{tokens}.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.col(f"{tokens}.ids").alias("token_ids")
    return coded.select("doc_id", "lang", "source", ids, exact.alias("decodes"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

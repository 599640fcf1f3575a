"""The operators of this subpackage applied to the tables of a folder.

Each function takes (spark, folder) and returns one row per document, page or
vector of the whole table, with digests where the full result would be too wide.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import read_ranks, with_round_trip
from blotter.llm.clusters import fit_centroids, with_nearest_centroid
from blotter.llm.compression import with_quality
from blotter.llm.jaccard import Similarity, near_duplicates
from blotter.llm.language import SegmentationModel, count_pieces, with_language
from blotter.llm.mixing import with_repetitions, word_count
from blotter.llm.secrets import with_secrets
from blotter.llm.storage import written
from blotter.llm.toxicity import ToxicityModel, labelled_texts, train_toxicity, with_toxicity
from blotter.llm.urls import ALLOW, BLOCK, with_url_verdict
from blotter.llm.vectors import nearest, scaled_integers
from blotter.llm.whitening import fit_whitening, identity_error, with_whitened
from blotter.llm.wrappers import with_main_text
from blotter.sources.tables import read_table

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
RANK_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, compression ratios and verdict of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = with_quality(documents).select("doc_id", "quality.*")
    ratios = ["ratio", "chunk_ratio"]
    return judged.select(*judged.drop(*ratios).columns, *ratios)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their sequences of four words."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(documents, similarity=Similarity(words=4, percent=85))


def fold(key: str, folds: int) -> Column:
    """Fold of a row by its key alone, so that reruns hold out the same rows."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    ranks = read_ranks(rank_file or tokenizer_file(MULTILINGUAL_RANK_FILE))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    counts = count_pieces(documents.filter(~held_out), ranks).collect()
    found = with_language(documents.drop("lang"), SegmentationModel(counts, ranks))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Toxicity classifier learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    learned = fold("doc_id", 5) != 0
    labelled = labelled_texts(documents.filter(learned), labels.filter(learned), "doc_id")
    return train_toxicity(written(labelled, "toxicity-labels"), key="doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, toxicity_model(spark, folder), into="score")
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    documents = read_table(spark, folder, "documents")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = with_repetitions(written(sizes, "document-sizes"), key="doc_id", size="size")
    return mix.select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        (F.col("size") * F.col("mix.times")).alias("taken"),
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return with_url_verdict(pages, URL_RULES).select("page_id", "url_verdict.*")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    ranks = read_ranks(rank_file or tokenizer_file(RANK_FILE))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = with_round_trip(documents, ranks)
    ids = F.col("tokens.ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", scaled_integers(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages, into="text").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components, with the spread of its cluster and of all."""
    embeddings = read_table(spark, folder, "embeddings").filter(F.size("embedding") == 64)
    whole = F.transform(scaled_integers(F.col("embedding"), 64), lambda x: x.cast("long"))
    vectors = written(embeddings.select("vec_id", whole.alias("vector")).filter("vector IS NOT NULL"), "vectors")
    centroids = fit_centroids(vectors, k=16, rounds=3)
    found = with_nearest_centroid(vectors, centroids).select("vec_id", "nearest.*")
    found = written(found, "clusters")
    spread = {r["cluster"]: r["spread"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([spread.get(n, 0) for n in range(len(digests))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's 32 leading whitened components, with its squared distance from the mean.

    All vectors of the table must have the same length.
    """
    embeddings = read_table(spark, folder, "embeddings")
    whole = F.transform(scaled_integers(F.col("embedding"), 64), lambda x: x.cast("long") + 1_000_000)
    vectors = embeddings.select("vec_id", whole.alias("vector")).filter("vector IS NOT NULL")
    vectors = written(vectors, "vectors")
    whitening = fit_whitening(vectors, components=32)
    if whitening is None:
        values, n, sums, error = vectors.withColumn("values", F.array().cast("array<double>")), 0, [], 0.0
        explained: list[float] = []
    else:
        values, error = with_whitened(vectors, whitening, into="values"), identity_error(vectors, whitening)
        n, sums = whitening.centre.n, whitening.centre.sums.tolist()
        explained = (whitening.variances / (whitening.total_variance or 1)).tolist()
    apart = F.zip_with("vector", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda held, x: held + x * x)
    # Worked out before the rows multiply.
    rows = values.withColumn("deviation", deviation)
    rows = rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return with_secrets(documents).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(F.filter(found, lambda span: span.kind != "novel")), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )

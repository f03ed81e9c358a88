"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    every,
    lit,
    posexplode,
    sha2,
    size,
    try_sum,
    when,
)

from nichemap.functions.columns import all_not_null
from nichemap.llm import bpe
from nichemap.llm.clustering import fit_centroids
from nichemap.llm.curriculum import mix_sources, assign_schedules_round_robin
from nichemap.llm.grid import QuantizationGrid
from nichemap.llm.jaccard import cluster_with_link_counts
from nichemap.llm.neighbours import find_nearest_neighbours
from nichemap.llm.packing import tokenize_and_chunk, pack
from nichemap.llm.page_outcomes import PageRules
from nichemap.llm.quality import evaluate_quality
from nichemap.llm.repeated_bytes import remove_repeated_bytes
from nichemap.llm.repeated_windows import remove_repeated_windows
from nichemap.llm.scratch import store
from nichemap.llm.toxicity import score_toxicity, train_toxicity_model
from nichemap.llm.urls import UrlRule, classify_urls
from nichemap.llm.whitening import whiten

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Mean weights are 1, 2 and 3: the first schedule decays, the second peaks at the midpoint, and the third ramps up.
SCHEDULES = ((1.5, 0.5), (1.5, 2.5, 1.5), (2.0, 4.0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours of every twentieth embedding by inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    ).orderBy("query_id", "rank")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_with_link_counts(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score every document with it."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. If no URL rule matches, fall back to the host's rate of `PageRules` violations."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", PageRules().is_bad("html").alias("bad")
    )
    classified = classify_urls(store(pages, "page-outcomes"), URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "bad",
        "bad_rate",
        "bad_rate_bound",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("source", "host_failure_rate"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return counts and a digest per document."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return counts and a digest per document."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    span_count = size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), bpe.load_vocabulary(TOKENIZER_FILE)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through BPE encoding and decoding."""
    vocabulary = bpe.load_vocabulary(TOKENIZER_FILE)
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and inertia after three iterations of k-means with 16 centroids."""
    embeddings = read_table(spark, data_dir, "embeddings")
    centroids = fit_centroids(
        embeddings, QuantizationGrid(dimensions=64, scale=64), clusters=16, passes=3
    )
    assignments = store(
        centroids.assign(embeddings).select("vec_id", "cluster", "distance"), "clusters"
    )
    clusters = centroids.describe(assignments)
    inertia = clusters.select(
        when(every(all_not_null("inertia")), try_sum("inertia"))
    ).scalar()
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        inertia.alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first four whitened components, with the transform fitted on deduplicated vectors."""
    whitened = whiten(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"),
        components=4,
    )
    return whitened.rows.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitened.transform.centre.n).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(whitened.transform.explained)
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(whitened.identity_error).alias("identity_error"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources into a curriculum and return each document's sampled word count and training step range."""
    docs = read_table(spark, data_dir, "documents")
    samples = mix_sources(
        docs, assign_schedules_round_robin(docs, SCHEDULES), budget=1.0, max_epochs=3
    )
    return (
        samples.groupBy("doc_id", "size", "source_size", "target", "source", "place")
        .agg(
            F.sum("words").alias("taken"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_step",
            "last_step",
        )
    )

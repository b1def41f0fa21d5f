"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables.

The inputs are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). Queries that train a model flag the rows excluded from
training as ``held_out``, so their output can also be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm import (
    language,
    likelihood,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    range_join,
    sharding,
    toxicity,
)
from filingpulse.llm.lattice import PieceModel
from filingpulse.llm.sampling import in_fold
from filingpulse.llm.statistics import with_size_and_quality
from filingpulse.llm.tokens import resolve_tokenizer_path

MIN_QUALITY = 0.3
SOURCE_MIX = mixing.MixConfig(weights=(1, 2, 3), budget=1.0, max_epochs=3)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's calibrated quality probability and its prediction at threshold 0.3."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = quality.fit_quality_model(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    )
    score = F.col("quality_score")
    return quality.with_quality_score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = language.fit_language_model(docs.where(~held_out))
    return language.with_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, input_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, embeddings.where("vec_id % 50 = 0"), k=5
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose word trigrams have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicates.cluster_similar_documents(
        docs, similarity=0.9, shingle_words=3
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    docs = with_size_and_quality(read_table(spark, input_dir, "documents"))
    mixed = mixing.with_copies(docs, SOURCE_MIX, mixing.plan_mix(docs, SOURCE_MIX))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's expected severity (0 clean, 1 mild, 2 severe) and predicted label."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    labels = read_table(spark, input_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity_model(docs, labels, flag_levels=2)
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("grade") > 0).cast("int").alias("predicted"),
        "severity",
        "grade",
    )


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's log10 probability over all subword segmentations and by word counts."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    counts = likelihood.count_words(docs, training=~held_out)
    model = likelihood.adapt_model(
        PieceModel.load(resolve_tokenizer_path(SCORING_VOCABULARY)), counts
    )
    scores = likelihood.score_documents(docs, counts, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "text",
        sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharding.assign_shards(docs, shards=8).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return range_join.cluster_similar_vectors(
        embeddings, min_cosine=0.93, within="label"
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, input_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(
        checksums, SEQUENCE_TOKENS, packing.choose_pool_count(docs)
    )

"""Turn raw documents into packed training sequences using the ``filingpulse.llm`` operators.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input schema, so empty input produces empty output. Stages
process text without truncation and are safe from column name collisions.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm import language, mixing, near_duplicates, packing, quality, queries
from filingpulse.llm.statistics import with_size_and_quality
from filingpulse.llm.tokens import resolve_tokenizer_path
from filingpulse.plans.report import report
from filingpulse.session import build_session
from filingpulse.sources.table import materialize

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that protects the originals from overwrites."""
    return docs.select(F.struct("*").alias("row"), *input_cols)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language matches ``lang`` and meets ``MIN_LANGUAGE_SCORE``.

    A null ``lang`` matches any language the model was trained on. Documents whose text is null or
    has no letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language.fit_language_model(docs)
    scored_df = language.with_language(_wrap_rows(docs, "text", "lang"), model)
    matches_lang = F.col("language") == F.coalesce("lang", "language")
    meets_threshold = F.col("language_score") >= MIN_LANGUAGE_SCORE
    return scored_df.where(matches_lang & meets_threshold).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    All documents are kept if none is labelled. Null text is scored as an empty string. The
    threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    model = quality.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    scored_df = quality.with_quality_score(_wrap_rows(docs, "text"), model)
    return scored_df.where(F.col("quality_score") >= queries.MIN_QUALITY).select(
        "row.*"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and keep the lowest id in each cluster of near duplicates.

    The similarity threshold is inclusive. Rows with no id, no text or no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with weights cycling through 1, 2, 3, returning one row per sampled copy.

    A null source sorts last, and null or empty text has size 0. Duplicate rows are sampled
    identically.
    """
    sized_df = with_size_and_quality(_wrap_rows(docs, "doc_id", "source", "text"))
    return mixing.mix_sources(sized_df, queries.SOURCE_MIX).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into sequences.

    Null or empty text yields only the end-of-document token. Ties in chunk length are broken by
    hash.
    """
    tokenizer = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage.

    Logs the output row count of each stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, row_count = materialize(stage(spark, docs, sf_dir))
        report(name, {"rows": row_count})
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.inputs)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()

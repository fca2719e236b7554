"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: toxicity filtering, language filtering, near-duplicate removal and benchmark
decontamination. The remaining documents are tokenized and packed.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, from which it may read labels,
language tags and benchmark data. Filtering stages return the retained rows unchanged, including any extra columns.
All stages handle null ids, duplicate rows and empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import read_table
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.languages import fit_corpus_language_model, filter_by_language
from starmart.llm.packing import chunk_documents, pack_chunks
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import fit_corpus_toxicity_model, drop_toxic
from starmart.scratch import new_scratch_path, short_lived_intermediates
from starmart.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or higher on the corpus's toxicity lexicon. Null and empty texts are kept."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not identified as one of the corpus languages, such as those with no letters."""
    return filter_by_language(docs, fit_corpus_language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 80% of a benchmark item's 5-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with token ids and packed positions. Null text yields only the end token."""
    return pack_chunks(chunk_documents(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the corpus documents and return the packed chunks.

    Each stage writes Parquet to a directory named after it, which the next stage reads. If ``output_dir`` is not
    set, outputs are kept in the cluster's shared scratch directory until the application exits.
    """
    base_path = output_dir or new_scratch_path(spark, "pipeline")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_intermediates():
            stage(spark, df, sf_dir).write.parquet(f"{base_path}/{name}")
        df = spark.read.parquet(f"{base_path}/{name}")
    return df


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for each stage's result")
    args = parser.parse_args()
    run_pipeline(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()

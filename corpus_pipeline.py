"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialised as
Parquet in the shared scratch directory, so losing an executor only requires recomputing part of one stage. All stages
except the last return the retained rows unchanged, preserving the input columns, and every stage supports empty
input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm import bpe, recipe
from ticketlake.llm.pretokens import tokenizer_path
from ticketlake.llm.quality_rules import (
    order_rules_by_efficiency,
    filter_passing_documents,
    profile_rules,
)
from ticketlake.llm.stages import publish_stages, run_stages
from ticketlake.llm.tables import read_table
from ticketlake.settings import build_session


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as empty, and duplicate rows get the same prediction. All rows are kept unless the labels
    include both classes.
    """
    return recipe.quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep(
        docs
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are rejected as too short, and duplicate rows get the same verdict.
    """
    return filter_passing_documents(
        docs, order_rules_by_efficiency(profile_rules(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Duplicate rows belong to the same group, as do all texts that contain no words.
    """
    return recipe.SIMHASH.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, emitting each zero to two times with its original id.

    Null is treated as its own source, duplicate rows count as separate documents, and texts with no words are dropped.
    """
    return recipe.build_mixer(docs).mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256`, `source` and token `ids`.

    Null or empty text produces no token ids, and duplicate rows are preserved.
    """
    encoded_df = bpe.round_trip(docs, tokenizer_path(recipe.BYTE_TOKENIZER))
    return encoded_df.select("doc_id", *recipe.round_trip_digests(), "source", "ids")


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish each stage's result as a table. Rerunning with the same output directory resumes the previous run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; take a new one for new data",
    )
    options = parser.parse_args(arguments)
    docs = read_table(build_session("corpus-pipeline"), options.data, "documents")
    for name, stage_df in publish_stages(
        docs, STAGES, options.data, options.output
    ).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()

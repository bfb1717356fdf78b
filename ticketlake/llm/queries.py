"""Predefined corpus queries: each applies one operator, with its production settings, to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, octet_length

from ticketlake.llm import bpe, recipe
from ticketlake.llm.columns import sanitize_text
from ticketlake.llm.extraction import Extractor, label_by_markup
from ticketlake.llm.pretokens import tokenizer_path
from ticketlake.llm.quality_rules import (
    REPORTED_METRICS,
    order_rules_by_efficiency,
    profile_rules,
    with_rule_verdict,
)
from ticketlake.llm.tables import read_table
from ticketlake.llm.token_counts import with_token_count
from ticketlake.llm.token_files import read_token_files, write_token_files
from ticketlake.llm.urls import RULE_SCHEMA, UrlFilter, label_page_quality
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.scratch import scratch_path


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with SimHash.

    Per document: `doc_id`, the SimHash `fingerprint` of its 3-word shingles in hexadecimal, and `component_id`, the
    smallest id in its connected component. Fingerprints are linked if their Hamming distance is at most 3.
    """
    clusters_df = recipe.SIMHASH.classes(read_table(spark, sf_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from web pages.

    Per page: `page_id`, `url`, `text` and `n_chars` (its length in code points). Word and tag weights are learned from
    the pages whose markup identifies the article.
    """
    pages = read_table(spark, sf_dir, "pages")
    extracted_df = Extractor.fit(label_by_markup(pages)).with_text(pages)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or too unlike prose to train on.

    Per document: `doc_id`, its counts of words, characters in words, symbols, repeated lines and words in repeated
    3-word windows, `base_failed` (under 50 words, or over half of them in such windows) and `kept` (passes all rules).
    """
    docs = read_table(spark, sf_dir, "documents")
    verdicts_df = with_rule_verdict(
        docs, order_rules_by_efficiency(profile_rules(docs))
    )
    return verdicts_df.select("doc_id", *REPORTED_METRICS, "base_failed", "kept")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity.

    Per vector: `vec_id`, `n_links` (the number of other vectors with similarity of at least 0.93), `component_id` (the
    smallest id in its connected component) and `kept` (`vec_id` equals `component_id`).
    """
    return recipe.EMBEDDING_DEDUP.classes(read_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on a labelled subset.

    Per document: `doc_id`, `held_out` (its label, if any, was excluded from training), `score` from 0 to 1, and
    `predicted`, which is 1 if the score is at least 0.3.
    """
    docs = read_table(spark, sf_dir, "documents")
    scored_df = recipe.rank_by_quality(
        docs, read_table(spark, sf_dir, "labels"), ["doc_id"]
    ).scores()
    return scored_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide which URLs to fetch and keep.

    Per page: `page_id`, `host`, `path`, the longest matching `rule`, `verdict`, `bad_rate` (the host's estimated
    fraction of bad pages) and its lower bound, `bad_rate_low`. The verdict comes from the rule if one matches, and
    otherwise from `bad_rate_low`. A page counts as bad if the quality rules reject its text.
    """
    pages = read_table(spark, sf_dir, "pages")
    verdicts_df = UrlFilter().judge(
        pages,
        label_page_quality(pages),
        create_literal_df(spark, recipe.URL_RULES, RULE_SCHEMA),
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens to budget a training run and flag documents that exceed the context window.

    Per document: `doc_id`, `n_bytes` in UTF-8, `n_tokens` and `over_limit` (more than 2048 tokens).
    """
    docs = read_table(spark, sf_dir, "documents")
    return with_token_count(
        docs, tokenizer_path(recipe.WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > recipe.CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a training data mix with fixed source weights.

    Per document: `doc_id`, its `size` in words, its source's `source_size` and `target`, `taken` (words sampled from
    the document, including repeats) and the corresponding number of whole `copies`.
    """
    docs = read_table(spark, sf_dir, "documents")
    return (
        recipe.build_mixer(docs)
        .plan(docs)
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )


def token_file_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and compute checksums.

    Per stored document: `doc_id`, `start` (its global token offset), `n_tokens` (including the end token) and
    `ids_crc32` of its token ids as little-endian 32-bit integers. The files are written to the scratch directory.
    """
    output_dir = scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(recipe.WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_file,
        recipe.END_ID,
    )
    stored_df = read_token_files(spark, output_dir, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode documents with byte-level BPE to show that the round trip is lossless.

    Per document: `doc_id`, `n_tokens`, `ids_sha256` of the comma-separated decimal token ids, and `decoded_sha256`.
    """
    docs = read_table(spark, sf_dir, "documents")
    round_trip_df = bpe.round_trip(
        docs, tokenizer_path(recipe.BYTE_TOKENIZER, tokenizer_dir)
    )
    return round_trip_df.select("doc_id", *recipe.round_trip_digests())

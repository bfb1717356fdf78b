"""Production settings for the corpus operators, shared by the predefined queries and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from ticketlake.llm.embeddings import EmbeddingDedup
from ticketlake.llm.mixing import Mixer, assign_cyclic_weights
from ticketlake.llm.quality_ranker import QualityClassifier, RankedCorpus, rank_corpus
from ticketlake.llm.simhash import SimHash

SIMHASH = SimHash(shingle_words=3, radius=3, seed=42)
EMBEDDING_DEDUP = EmbeddingDedup(threshold=0.93)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_ID = 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set excluded from training. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def rank_by_quality(
    docs: DataFrame, labels: DataFrame, carried: Sequence[str] = ("*",)
) -> RankedCorpus:
    """Rank documents with a classifier trained on the non-holdout labels, retaining the `carried` columns."""
    return rank_corpus(docs, labels.filter(~is_held_out()), carried)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Return only the classifier from `rank_by_quality`.

    Filtering with it recomputes the features, but avoids materializing a copy of the texts.
    """
    return rank_by_quality(docs, labels, carried=()).classifier


def build_mixer(docs: DataFrame) -> Mixer:
    """Build a mixer with cyclic source weights 3, 1, 2, a budget of 150% of all words, and up to 2 copies per doc."""
    return Mixer(assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2)


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of the comma-separated decimal `ids` and of `decoded`."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]

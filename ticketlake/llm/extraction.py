"""Main-text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labeled pages are used to estimate the probability that a token with given features is content. A word scores that
probability (positive) and a tag scores its logarithm (negative). One linear scan finds the contiguous region with the
highest total. Boilerplate inside that region, such as an ad between two paragraphs, is excluded from the text.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    when,
    xxhash64,
)

from ticketlake.llm.columns import sanitize_text
from ticketlake.llm.html_tokens import (
    BESIDE,
    BLOCK_BREAK,
    FURNITURE,
    MARKED,
    UNMARKED,
    PageTokenizer,
)
from ticketlake.llm.workers import Kernel, batch_udf, prepare_workers, slice_batches
from ticketlake.sources.scratch import materialize, temporary_scratch

# Tags that structure or style body text, and tags used for page layout.
_TEXT_TAGS = (
    "abbr b blockquote br cite code dd dl dt em h1 h2 h3 h4 h5 h6 i mark ol p pre q s small span strong sub sup u"
).split()
_LAYOUT_TAGS = "a article body div figure hr html img li main section table tbody td th tr ul".split()

# Prior probability of content for each feature. Only these features get a weight, which bounds the model size; any
# other tag or text container maps to `<other>` or `in other`.
PRIOR_RATES = {
    **{f"<{name}>": 0.9 for name in _TEXT_TAGS},
    **{f"<{name}>": 0.3 for name in [*_LAYOUT_TAGS, "other"]},
    **{f"in {name}": 0.9 for name in "blockquote h1 h2 h3 h4 h5 h6 p pre".split()},
    **{f"in {name}": 0.5 for name in "article body div li section td other".split()},
    "in a": 0.2,
    f"<{FURNITURE}>": 0.02,
    f"in {FURNITURE}": 0.02,
}
PRIOR_PLACE_RATES = {MARKED: 0.999, UNMARKED: 0.5, BESIDE: 0.001, FURNITURE: 0.001}

# Pseudo-count of each prior, in tokens. Weights are clipped so that a token's location can outweigh its type.
_PRIOR_TOKENS = 20
_GREATEST_WEIGHT = 4.0
_GREATEST_PLACE_WEIGHT = 9.0


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first slice with the highest positive sum, or an empty slice if there is none (Kadane's algorithm)."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = index + 1, 0.0
        elif running_sum > best_sum:
            best = slice(start, index + 1)
            best_sum = running_sum
    return best


def _normalize_feature(feature: str) -> str:
    return (
        feature
        if feature in PRIOR_RATES
        else "<other>" if feature.startswith("<") else "in other"
    )


@dataclass(frozen=True)
class Extractor:
    """A main-text extractor based on feature counts inside and outside the content of labeled pages."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, labeled_pages: DataFrame, sample_size: int = 2000) -> "Extractor":
        """Fit feature counts on pages (`html`, `content`), where `content` is the substring of the HTML to extract.

        Samples about `sample_size` pages with content, however rare they are, and at most twice that many. Duplicates
        count once. Pages whose content is null, empty or not found in their HTML are skipped. If no pages remain, the
        model uses the prior weights.
        """
        spark = labeled_pages.sparkSession
        prepare_workers(spark)
        with temporary_scratch(spark):
            sample = _sample_training_pages(labeled_pages, sample_size).repartition(
                spark.sparkContext.defaultParallelism
            )
            partial_counts = sample.mapInArrow(
                _count_features, "feature string, inside long, outside long"
            )
            totals = partial_counts.groupBy("feature").agg(
                F.sum("inside"), F.sum("outside")
            )
            return cls(
                {
                    feature: (inside, outside)
                    for feature, inside, outside in totals.collect()
                }
            )

    def weight(self, feature: str) -> float:
        """Return the clipped log-odds that a token with this feature is content."""
        is_location = feature in PRIOR_PLACE_RATES
        prior = (PRIOR_PLACE_RATES if is_location else PRIOR_RATES)[feature]
        limit = _GREATEST_PLACE_WEIGHT if is_location else _GREATEST_WEIGHT
        inside, outside = self.counts.get(feature, (0, 0))
        odds = (inside + prior * _PRIOR_TOKENS) / (
            outside + (1 - prior) * _PRIOR_TOKENS
        )
        return max(-limit, min(limit, math.log(odds)))

    def unit_score(self, kind: str, location: str) -> float:
        """Score a single tag or word from its token type and location."""
        probability = 1 / (
            1 + math.exp(-self.weight(_normalize_feature(kind)) - self.weight(location))
        )
        return math.log(probability) if kind.startswith("<") else probability

    def with_text(self, pages: DataFrame) -> DataFrame:
        """Add or replace the `text` column with the main text extracted from the full `html`, without a shuffle.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined by two
        newlines. The text is empty if the HTML is null, empty or all boilerplate. Ties go to the first region, and
        duplicate rows get identical text.
        """
        return pages.withColumn(
            "text",
            batch_udf(pages.sparkSession, self._kernel, "string")(
                sanitize_text("html")
            ),
        )

    def _kernel(self) -> Kernel:
        score = lru_cache(maxsize=4096)(self.unit_score)

        def extract_main_text(html: str) -> str:
            tokenizer = PageTokenizer()
            tokenizer.feed(html)
            tokens = tokenizer.finish()
            scores = (
                score(kind, location) * (1 if words is None else words)
                for kind, location, words, _ in tokens
            )
            fragments = (
                token.text
                for token in tokens[find_max_subarray(scores)]
                if token.where != FURNITURE
            )
            blocks = (
                "".join(run)
                for is_break, run in groupby(
                    fragments, lambda text: text is BLOCK_BREAK
                )
                if not is_break
            )
            return "\n\n".join(
                filter(None, (" ".join(block.split()) for block in blocks))
            )

        return lambda pages: pa.array(
            map(extract_main_text, pages.to_pylist()), pa.string()
        )


def _sample_training_pages(labeled_pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` distinct pages with content, raising the rate until enough or all are included.

    Sampling hashes only `html`, so a derived `content` column is computed only for the sampled pages.
    """
    total = max(labeled_pages.count(), 1)
    hash_cutoff = sample_size
    while True:
        pages = labeled_pages.filter(pmod(xxhash64("html"), lit(total)) < hash_cutoff)
        sanitized = pages.select(
            *(sanitize_text(name).alias(name) for name in ("html", "content"))
        )
        examples = materialize(
            sanitized.filter(col("content") != "").distinct().limit(2 * sample_size)
        )
        num_examples = examples.count()
        if 2 * num_examples >= sample_size or hash_cutoff >= total:
            return examples
        hash_cutoff = min(
            total, hash_cutoff * max(2, sample_size // (num_examples + 1))
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in slice_batches(batches):
        for html, content in zip(
            batch["html"].to_pylist(), batch["content"].to_pylist()
        ):
            if content not in html:
                continue
            tokenizer, boundaries = PageTokenizer(), []
            for part in html.partition(content):
                tokenizer.feed(part)
                boundaries.append(len(tokenizer.tokens))
            for index, (kind, location, words, _) in enumerate(tokenizer.finish()):
                counts = (
                    inside
                    if boundaries[0] <= index < boundaries[1] and location != FURNITURE
                    else outside
                )
                for feature in (_normalize_feature(kind), location):
                    counts[feature] += 1 if words is None else words
    if features := sorted(inside | outside):
        counts = {
            "inside": [inside[name] for name in features],
            "outside": [outside[name] for name in features],
        }
        yield pa.record_batch({"feature": features, **counts})


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages with the inner HTML of their `<article>` as `content`, or null unless there is exactly one."""
    html = sanitize_text("html")
    has_single_article = regexp_count(html, lit(r"(?i)<article[\s>]")) == 1
    inner_html = regexp_extract(html, r"(?is)<article(?:\s[^>]*)?>(.*)</article\s*>", 1)
    return pages.select("html", when(has_single_article, inner_html).alias("content"))

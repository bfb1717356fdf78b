"""Extract topics from free-text resolution descriptions using k-means on bag-of-words vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    lower,
    md5,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
)

from ticketlake.functions.measures import is_closed
from ticketlake.models.hashing import build_feature_hasher
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ranking import get_top_row, greatest, smallest, top_rows
from ticketlake.sources.scratch import materialize, releases_steps

# The first sentence gets extra weight because it states the outcome; boilerplate and visit notes follow it.
FIRST_SENTENCE_WEIGHT = 8

_NEGATIONS = {"no", "nor", "not"}
_TERMS_PER_TOPIC = 5


def _distinct_words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0))


def _tokenize_resolutions(closed: DataFrame) -> DataFrame:
    """Return the `tickets` count and `words` of each distinct resolution, repeating first-sentence words for weight."""
    first_sentence = _distinct_words(substring_index("answer", ".", 1))
    all_words = concat(
        _distinct_words(col("answer")),
        flatten(array_repeat(first_sentence, FIRST_SENTENCE_WEIGHT - 1)),
    )
    resolutions = (
        closed.dropna(subset="answer")
        .groupBy("answer_key", "answer")
        .agg(count("*").alias("tickets"))
    )
    stop_words = sorted(
        set(StopWordsRemover.loadDefaultStopWords("english")) - _NEGATIONS
    )
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="words",
        stopWords=stop_words,
        caseSensitive=True,
    )
    return materialize(
        remover.transform(resolutions.withColumn("all_words", all_words)).drop(
            "answer", "all_words"
        )
    )


@releases_steps
def _cluster_resolutions(closed: DataFrame, themes: int, seed: int) -> DataFrame:
    """Return the `topic_no` and `topic_terms` of each resolution that has at least one token."""
    resolutions = _tokenize_resolutions(closed).filter(size("words") > 0)
    if resolutions.isEmpty():
        return resolutions.selectExpr(
            "answer_key", "BIGINT(NULL) AS topic_no", "STRING(NULL) AS topic_terms"
        )

    term_counts = build_feature_hasher(resolutions, "words", "counts").transform(
        resolutions
    )
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
    model = KMeans(k=themes, weightCol="tickets", initSteps=4, seed=seed).fit(vectors)
    topic = (col("prediction") + 1).cast("long").alias("topic_no")
    clustered = materialize(
        model.transform(vectors).select(*resolutions.columns, topic)
    )
    return join_summary(
        clustered.select("answer_key", "topic_no"),
        _get_top_terms(clustered),
        ["topic_no"],
    )


def _get_top_terms(clustered: DataFrame) -> DataFrame:
    """Return each topic's top terms as `topic_terms`, ranked by relative term frequency weighted by ticket count."""
    weight = (col("tickets") / size("words")).cast("decimal(28,9)").alias("weight")
    term_weights = clustered.select("topic_no", weight, "words").withColumn(
        "word", explode("words")
    )
    # Decimal sums are exact, so terms that always co-occur tie and are then ordered alphabetically.
    totals = term_weights.groupBy("topic_no", "word").agg(
        F.sum("weight").alias("weight")
    )
    top_terms = top_rows(
        totals, ["topic_no"], [greatest("weight"), smallest("word")], _TERMS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("rank_no", "word")))
    return top_terms.groupBy("topic_no").agg(
        array_join(sorted_terms["word"], ", ").alias("topic_terms")
    )


def assign_topics(tickets: DataFrame, themes: int = 10, seed: int = 0) -> DataFrame:
    """Return each closed ticket with the `topic_no` and `topic_terms` of its latest resolution.

    Agencies use templated text, so resolutions are deduplicated and weighted by ticket count. The agency name is
    removed because it identifies the responder, not the outcome. Resolutions without tokens get a null topic.
    """
    resolution = replace(
        "resolution_description", coalesce("agency_name", lit("")), lit(" ")
    )
    closed = (
        tickets.filter(is_closed())
        .dropna(subset="ticket_id")
        .withColumn("answer", resolution)
    )
    closed = closed.withColumn("answer_key", md5("answer"))
    topics = _cluster_resolutions(closed, themes, seed)

    ticket_cols = ("agency", "problem", "answer_key")
    latest = get_top_row(
        closed,
        ["ticket_id"],
        [greatest("resolution_action_updated_date"), *map(smallest, ticket_cols)],
    )
    return join_summary(
        latest.select("ticket_id", *ticket_cols), topics, ["answer_key"], "left"
    ).drop("answer_key")

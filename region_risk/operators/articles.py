"""Compute news signals directly from an article corpus.

Terms and names match as consecutive whole words; matching is case-insensitive but
accent-sensitive. Each text is tokenized once, in the scan stage, so only ids and short candidate
phrases are shuffled. Rows with the same ``article_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_sub,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    split,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from region_risk.functions.text import collapsed, has_any_phrase, words
from region_risk.functions.values import or_zero
from region_risk.operators.columns import explode_records, with_columns_no_pushdown
from region_risk.schemas import COUNTRY_WEEK_KEY, TOPIC_TERMS, TOPICS
from region_risk.session import MAX_BROADCAST_ROWS, get_partition_count

TopicTerms = dict[str, list[str]]

# Number of hash buckets for each phrase's first word. Caps the size of the broadcast lookup.
FIRST_WORD_SLOTS = 2**20
# Salt buckets for skewed keys in a stream, such as a hot country or a heavily duplicated article.
NUM_SALT_BUCKETS = 32


def tag_topics(articles: DataFrame, terms: TopicTerms = TOPIC_TERMS) -> DataFrame:
    """Return the distinct (article, topic) pairs where the article contains a topic term."""
    tagged = _with_topics(articles, terms)
    return tagged.select("article_id", explode("topics").alias("topic")).distinct()


def country_phrases(panel: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return search phrases per normalized panel country: its aliases if any, else its name."""
    raw_countries = panel.select("country").distinct()
    countries = raw_countries.withColumn("country", collapsed(col("country")))
    joined = countries.join(aliases.distinct(), "country", "left")
    phrase = array_join(words(coalesce("alias", "country")), " ")
    return (
        joined.select("country", phrase.alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
    )


def tag_countries(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the distinct (article, country) phrase matches, including overlapping matches."""
    return _match_country_phrases(
        _with_words(articles), phrases, ["article_id"]
    ).distinct()


def extract_country_mentions(
    articles: DataFrame, phrases: DataFrame, terms: TopicTerms = TOPIC_TERMS
) -> DataFrame:
    """Return one row per country mention in articles with a publication date and a topic.

    The output columns are ``article_id``, ``published_on``, ``topics`` and ``country``.
    ``articles`` may be a streaming DataFrame.
    """
    dated = articles.filter(col("published_at").isNotNull())
    tagged = _with_topics(
        dated.withColumn("published_on", to_date("published_at")), terms
    )
    relevant = tagged.filter(size("topics") > 0)
    return _match_country_phrases(
        relevant, phrases, ["article_id", "published_on", "topics"]
    )


def count_daily_articles(
    articles: DataFrame, phrases: DataFrame, terms: TopicTerms = TOPIC_TERMS
) -> DataFrame:
    """Count articles per country, topic and day. Days without articles are omitted."""
    return (
        extract_country_mentions(articles, phrases, terms)
        .distinct()
        .withColumn("topic", explode("topics"))
        .groupBy("country", "topic", "published_on")
        .agg(count("*").alias("n_articles"))
    )


def filter_to_lookback_range(
    articles: DataFrame, country_weeks: DataFrame, days: int
) -> DataFrame:
    """Keep articles from ``days`` days before the first week up to the start of the last week."""
    start = country_weeks.agg(
        date_sub(F.min("week"), days).cast("timestamp_ntz")
    ).scalar()
    end = country_weeks.agg(F.max("week").cast("timestamp_ntz")).scalar()
    return articles.filter((col("published_at") >= start) & (col("published_at") < end))


def count_articles_in_windows(
    country_weeks: DataFrame,
    daily_counts: DataFrame,
    window_days: Sequence[int],
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Count the articles in each lookback window preceding each country-week.

    Returns one ``<topic>_count`` column per topic, with 0 when nothing was published. To avoid a
    range join, the weeks and daily counts are unioned into one timeline per country, with at most
    one row per day. Each window's count is then the difference between two cumulative sums.
    """
    counts = daily_counts.withColumnRenamed("published_on", "week")
    requested = country_weeks.select(*COUNTRY_WEEK_KEY, lit(True).alias("is_asked"))
    topic_sums = [
        F.sum(when(col("topic") == t, col("n_articles"))).alias(t) for t in topics
    ]
    timeline = (
        counts.unionByName(requested, allowMissingColumns=True)
        .repartition(get_partition_count(country_weeks.sparkSession), "country")
        .groupBy(*COUNTRY_WEEK_KEY)
        .agg(bool_or("is_asked").alias("is_asked"), *topic_sums)
        .withColumn("day", unix_date("week"))
    )

    def cumulative_sum(topic: str, days_ago: int) -> Column:
        window = Window.partitionBy("country").orderBy("day")
        return or_zero(
            F.sum(topic).over(window.rangeBetween(Window.unboundedPreceding, -days_ago))
        )

    totals = timeline.withColumns(
        {
            f"{t}_{n}": cumulative_sum(t, n + 1)
            for t in topics
            for n in (0, *window_days)
        }
    )
    window_counts = (
        {"window_days": n}
        | {f"{t}_count": col(f"{t}_0") - col(f"{t}_{n}") for t in topics}
        for n in window_days
    )
    return totals.filter("is_asked").select(
        *COUNTRY_WEEK_KEY, explode_records(window_counts)
    )


def _with_words(articles: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(articles, {"words": words(col("text"))})


def _with_topics(articles: DataFrame, terms: TopicTerms) -> DataFrame:
    matches = [
        when(has_any_phrase(col("words"), phrases), lit([topic])).otherwise(array())
        for topic, phrases in terms.items()
    ]
    return with_columns_no_pushdown(_with_words(articles), {"topics": concat(*matches)})


def _match_country_phrases(
    articles: DataFrame, phrases: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` and the matched country for each occurrence of a country phrase.

    A bounded broadcast lookup maps hashed first words to phrase lengths, so candidate phrases are
    extracted only where a match could start. The candidates are then joined to the full phrase
    table, which can be any size. That join also removes false positives from hash collisions.
    """

    def hash_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), FIRST_WORD_SLOTS)

    phrase_words = split("phrase", " ")
    first_word_lookup = phrases.groupBy(hash_bucket(phrase_words[0]).alias("slot")).agg(
        collect_set(size(phrase_words)).alias("lengths")
    )
    candidate = array_join(F.slice("words", col("position") + 1, col("length")), " ")
    candidates = (
        articles.select(
            *keep_cols, "words", posexplode("words").alias("position", "word")
        )
        .join(broadcast(first_word_lookup), hash_bucket(col("word")) == col("slot"))
        .withColumn("length", explode("lengths"))
        .select(*keep_cols, candidate.alias("phrase"))
    )
    return _join_phrases(candidates, phrases).select(*keep_cols, "country")


def _join_phrases(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join candidates to phrases, allowing for skew when one country dominates the news.

    AQE handles skewed keys in batch queries. Streams need a broadcast or salted join instead.
    """
    if not candidates.isStreaming:
        return candidates.join(phrases, "phrase")
    if phrases.count() <= MAX_BROADCAST_ROWS:
        return candidates.join(broadcast(phrases), "phrase")
    all_salts = explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    salted = candidates.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.join(
        phrases.withColumn("salt", all_salts).hint("merge"), ["phrase", "salt"]
    )

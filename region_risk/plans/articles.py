"""Queries that derive news signals from the article corpus."""

from pyspark.sql import DataFrame, SparkSession

from region_risk.jobs import signals as jobs
from region_risk.jobs.workspace import Workspace
from region_risk.operators import articles
from region_risk.plans.inputs import Inputs


def tag_article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the conflict topics whose terms it contains."""
    return articles.tag_topics(Inputs(spark, data_dir).read("articles"))


def tag_article_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the panel countries it mentions by name or alias."""
    inputs = Inputs(spark, data_dir)
    return articles.tag_countries(inputs.read("articles"), inputs.country_phrases())


def daily_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per country, topic and day."""
    inputs = Inputs(spark, data_dir)
    return articles.count_daily_articles(
        inputs.read("articles"), inputs.country_phrases()
    )


def signals_from_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day topic counts for each country-week in the last eight weeks."""
    inputs = Inputs(spark, data_dir)
    source_dfs = inputs.panel(), inputs.read("articles"), inputs.read("country_aliases")
    return jobs.signals_from_articles(Workspace.temporary(spark), *source_dfs).rows


def backfill_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 90-day topic counts for every country-week in the panel."""
    inputs = Inputs(spark, data_dir)
    source_dfs = inputs.panel(), inputs.read("articles"), inputs.read("country_aliases")
    return jobs.backfill_signal_history(Workspace.temporary(spark), *source_dfs).rows

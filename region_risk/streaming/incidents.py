"""Streaming jobs that maintain tables from raw incident rows."""

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
)

from region_risk.operators import panel
from region_risk.operators.cleaning import clean_incidents
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.schemas import INCIDENT_COLUMNS, REGION_KEY, REGION_WEEK_KEY
from region_risk.streaming.base import StreamingJob, cached


class WeeklyRollup(StreamingJob):
    """Maintains totals per province and week. Each batch upserts only the keys it affects."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self._table(
            "totals", panel.PARTIAL_AGGREGATE_SCHEMA, REGION_WEEK_KEY
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return panel.compute_weekly_aggregates(clean_incidents(stream_df))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.totals.write(batch_df, batch)

    def read(self) -> DataFrame:
        return panel.with_centroids(self.totals.current()).select(
            *panel.WEEKLY_COLUMNS, "n_rows"
        )


class RegionFeatures(StreamingJob):
    """Maintains one row per province with its latest totals and trailing sums, ready for scoring.

    Only the five latest weeks are retained per province. Weeks are never retracted, so an evicted
    week is never needed again, and the state does not grow with the length of the history.
    """

    _MEASURES = [*panel.TOTAL_COLUMNS, "population_exposure"]
    _SCHEMA = (
        "country string, admin1 string, recent array<struct<week: date, total_events: double, "
        "total_fatalities: double, population_exposure: double>>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.regions = self._table("regions", self._SCHEMA, REGION_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(INCIDENT_COLUMNS)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        aggregates_df = panel.compute_weekly_aggregates(clean_incidents(batch_df))
        with cached(
            aggregates_df.select(*REGION_WEEK_KEY, *self._MEASURES)
        ) as incoming_df:
            existing_df = self.regions.current(
                before=batch, among=incoming_df.select(*REGION_KEY)
            )
            weeks_df = existing_df.select(*REGION_KEY, inline("recent")).unionByName(
                incoming_df
            )
            self.regions.write(self._newest_weeks(weeks_df), batch)

    def read(self) -> DataFrame:
        trailing_weeks = F.slice("recent", 2, panel.TRAILING_WEEKS)
        return self.regions.current().select(
            *REGION_KEY,
            *(col("recent")[0][name].alias(name) for name in ["week", *self._MEASURES]),
            aggregate(trailing_weeks["total_events"], lit(0.0), add).alias(
                "events_4w_sum"
            ),
            aggregate(trailing_weeks["total_fatalities"], lit(0.0), add).alias(
                "fatalities_4w_sum"
            ),
        )

    def _newest_weeks(self, weeks_df: DataFrame) -> DataFrame:
        """Aggregate by province and week, then collect each province's latest weeks, newest first."""
        weekly_df = (
            weeks_df.repartition(*REGION_KEY)
            .groupBy(*REGION_WEEK_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in panel.TOTAL_COLUMNS),
                F.max("population_exposure").alias("population_exposure"),
            )
        )
        recent_df = get_top_n_per_group(
            weekly_df, REGION_KEY, [desc("week")], panel.TRAILING_WEEKS + 1
        )
        sorted_weeks = sort_array(
            collect_list(struct("week", *self._MEASURES)), asc=False
        )
        return recent_df.groupBy(*REGION_KEY).agg(sorted_weeks.alias("recent"))

"""Historical escalation analysis: severity transitions, episodes and leading indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    explode,
    lit,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from region_risk.functions.severity import HIGH, band_of
from region_risk.functions.values import or_zero, safe_divide
from region_risk.operators.columns import explode_records
from region_risk.operators.forecasts import BAND_COLUMN
from region_risk.operators.metrics import confusion_matrix
from region_risk.operators.panel import align_to_weekly_grid
from region_risk.schemas import (
    COUNTRY_WEEK_KEY,
    REGION_KEY,
    TARGET,
    TOPICS,
    signal_column,
)


def count_severity_transitions(panel: DataFrame) -> DataFrame:
    """Count band transitions between consecutive rows of a province, for all 16 band pairs."""
    transitions = panel.select(
        band_of(col("total_fatalities")).alias("actual_band"),
        col(TARGET).alias("predicted_band"),
    )
    counts = confusion_matrix(transitions).toDF("from_band", "to_band", "n_rows")
    from_band_total = F.sum("n_rows").over(Window.partitionBy("from_band"))
    return counts.withColumn("share", safe_divide(col("n_rows"), from_band_total))


def find_high_severity_episodes(weekly: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Find runs of consecutive high-severity weeks per province and flag the forecast onsets.

    A calendar week without reports ends an episode. The peak is the week with the most fatalities,
    with ties going to the earliest. The forecast is the one made the week before the episode
    began; if there is none, ``forecast_band`` and ``was_warned`` are null.
    """
    fatalities = col("total_fatalities")
    window = Window.partitionBy(*REGION_KEY).orderBy("week")
    # Gaps and islands: the week minus its row number (in weeks) is constant within a run.
    run_key = date_sub("week", 7 * row_number().over(window))
    episodes = (
        align_to_weekly_grid(weekly)
        .filter(band_of(fatalities) == HIGH)
        .withColumns({"run": run_key, "is_newest": col("week") == col("last_week")})
        .groupBy(*REGION_KEY, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").cast("int").alias("n_weeks"),
            F.sum(fatalities).alias("total_fatalities"),
            min_by("week", struct(-fatalities, "week")).alias("peak_week"),
            F.max(fatalities).alias("peak_fatalities"),
            bool_or("is_newest").alias("is_ongoing"),
        )
        .drop("run")
    )
    onset_forecasts = forecasts.select(
        *REGION_KEY,
        date_add("week", 7).alias("first_week"),
        col(BAND_COLUMN).alias("forecast_band"),
    )
    was_warned = (col("forecast_band") == HIGH).alias("was_warned")
    joined = episodes.join(onset_forecasts, [*REGION_KEY, "first_week"], "left")
    return joined.select(*episodes.columns, "forecast_band", was_warned)


def compute_lead_correlation(
    panel: DataFrame, signals: DataFrame, max_lead: int = 4
) -> DataFrame:
    """Compute the Pearson correlation of each topic's count with later country-level fatalities.

    Leads range from 0 to ``max_lead`` weeks. ``signals`` must have one row per country and week.
    Weeks without panel rows contribute no pairs.
    """
    leads = list(range(max_lead + 1))
    future_fatalities = (
        panel.groupBy(*COUNTRY_WEEK_KEY)
        .agg(F.sum("total_fatalities").alias("fatalities"))
        .withColumn("lead_weeks", explode(lit(leads)))
        .withColumn("week", date_sub("week", 7 * col("lead_weeks")))
    )
    correlations = (
        future_fatalities.join(signals, COUNTRY_WEEK_KEY)
        .groupBy("lead_weeks")
        .agg(
            count("*").alias("n_pairs"),
            *(
                _safe_corr(signal_column(topic), "fatalities").alias(topic)
                for topic in TOPICS
            ),
        )
    )
    all_leads = panel.sparkSession.tvf.explode(lit(leads)).toDF("lead_weeks")
    unpivot_expr = explode_records(
        {"topic": topic, "correlation": col(topic)} for topic in TOPICS
    )
    return (
        all_leads.join(broadcast(correlations), "lead_weeks", "left")
        .select("lead_weeks", or_zero(col("n_pairs")).alias("n_pairs"), unpivot_expr)
        .select("topic", "lead_weeks", "n_pairs", "correlation")
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of raising an error if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )

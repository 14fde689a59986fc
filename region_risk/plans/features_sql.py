"""DuckDB reference SQL for the feature queries."""

from region_risk.plans.incidents_sql import BUILD_PANEL_SQL
from region_risk.plans.merge_sql import MERGE_SIGNALS_SQL
from region_risk.plans.values_sql import label, format_per_topic, ratio


def _features(exposure_expr: str) -> str:
    return f"""
    country, admin1, week, total_events, total_fatalities, population_exposure,
    events_4w_sum, fatalities_4w_sum, {format_per_topic("coalesce({column}, 0) AS {column}")},
    {ratio("total_fatalities", "total_events + 1")} AS fatalities_per_event,
    {ratio("total_fatalities", exposure_expr)} AS violence_per_capita,
    total_events * coalesce(gdelt_violence_count_30d, 0) AS events_x_gdelt
    """


TRAINING_FEATURES_SQL = f"""
SELECT {_features("population_exposure")}, severity_band_next_week,
       if(dense_rank() OVER (ORDER BY week) <= 4 * count(DISTINCT week) OVER () // 5,
          'train', 'test') AS split
FROM ({MERGE_SIGNALS_SQL})
WHERE severity_band_next_week IS NOT NULL
"""

SCORING_FEATURES_SQL = f"""
SELECT {_features("population_exposure + 1")}
FROM ({MERGE_SIGNALS_SQL})
QUALIFY week = max(week) OVER ()
"""

SPLIT_BY_WEEK_SQL = f"""
SELECT week, row_number() OVER (ORDER BY week)::INT AS week_number, split, count(*) AS n_rows
FROM ({TRAINING_FEATURES_SQL})
GROUP BY week, split
"""

SPLIT_BY_POSITION_SQL = f"""
SELECT country, admin1, week, row_number() OVER (ORDER BY country, admin1, week) AS row_position,
       if(row_position <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM ({BUILD_PANEL_SQL})
WHERE severity_band_next_week IS NOT NULL
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT split, severity_band_next_week,
       {label("severity_band_next_week")} AS severity_label_next_week,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({TRAINING_FEATURES_SQL})
GROUP BY split, severity_band_next_week
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT country, admin1, week, severity_band_next_week,
       count(*) OVER ()
           / count(DISTINCT severity_band_next_week) OVER ()
           / count(*) OVER (PARTITION BY severity_band_next_week) AS weight
FROM ({TRAINING_FEATURES_SQL})
WHERE split = 'train'
"""

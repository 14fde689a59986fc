"""End-to-end pipelines, from raw data to a forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from region_risk.jobs import incidents, merge, modelling, reports, signals
from region_risk.jobs.workspace import StageResults, Workspace
from region_risk.models.training import BoostingSettings
from region_risk.operators.cleaning import clean_incidents
from region_risk.sources.files import WriteResult
from region_risk.sources.landing import LandingArea


def run_weekly_pipeline(
    workspace: Workspace,
    landing: LandingArea,
    responses: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
    retrain: bool = True,
    renames: DataFrame | None = None,
    week_formats: Sequence[str] = (),
    as_trained: bool = False,
) -> dict[str, WriteResult]:
    """Run the weekly stages in order and return their results keyed by stage name.

    If ``retrain`` is false, the model and the forecast are left unchanged. The first failure aborts
    the run with a `StageError` naming the stage. Every stage is idempotent (it overwrites its
    output or skips completed work), so a failed run can simply be retried.
    """
    results = StageResults()
    run = results.run
    run("sync", lambda: incidents.sync_workbooks(landing))
    raw = run(
        "ingest", lambda: incidents.ingest_workbooks(workspace, landing, week_formats)
    )
    cleaned = run("clean", lambda: incidents.clean_incidents(workspace, raw))
    panel = run("panel", lambda: incidents.build_panel(workspace, cleaned))
    run(
        "signals",
        lambda: signals.ingest_signals(
            signals.SignalStore(workspace), panel, responses
        ),
    )
    run("merge", lambda: merge.merge_signals(workspace, panel, renames=renames))
    if retrain:
        run("train", lambda: modelling.train_boosted(workspace, settings=boosting))
        run("forecast", lambda: modelling.forecast_next_week(workspace, as_trained))
    run("reports", lambda: reports.build_reports(workspace))
    return results


def run_corpus_pipeline(
    workspace: Workspace,
    raw: DataFrame,
    articles: DataFrame,
    aliases: DataFrame,
    boosting: BoostingSettings = BoostingSettings(),
) -> dict[str, WriteResult]:
    """Build a forecast from raw incidents and a news corpus, training on the full history.

    Article counts do not depend on a news service, so every week has counts for all three lookback
    windows. The first failure aborts the run with a `StageError` naming the stage.
    """
    results = StageResults()
    run = results.run
    panel = run("panel", lambda: incidents.build_panel(workspace, clean_incidents(raw)))
    history = run(
        "news",
        lambda: signals.backfill_signal_history(workspace, panel, articles, aliases),
    )
    feature_df = run(
        "features",
        lambda: modelling.store_look_back_features(workspace, panel, history),
    )
    run(
        "train", lambda: modelling.train_lookback_model(workspace, feature_df, boosting)
    )
    run(
        "forecast",
        lambda: modelling.forecast_with_lookback_model(workspace, feature_df),
    )
    return results

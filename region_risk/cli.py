"""Command-line interface for running batch jobs, streaming jobs and predefined queries."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from region_risk import plans
from region_risk.errors import RegionRiskError
from region_risk.jobs import incidents, merge, modelling, reports, signals
from region_risk.jobs.deliveries import PanelStore, upsert_deliveries
from region_risk.jobs.signals import SignalStore
from region_risk.jobs.weekly import run_corpus_pipeline, run_weekly_pipeline
from region_risk.jobs.workspace import Workspace, log
from region_risk.models.training import BoostingSettings, ForestSettings
from region_risk.operators.cleaning import normalize_week_formats
from region_risk.operators.columns import get_count_columns
from region_risk.operators.dashboard import Selection
from region_risk.plans.inputs import Inputs
from region_risk.session import build_session
from region_risk.sources.csv_log import read_csv_log
from region_risk.sources.files import Metrics, write_csv, write_jsonl, write_parquet
from region_risk.sources.landing import FolderLanding, LandingArea
from region_risk.sources.scratch import own_scratch
from region_risk.streaming.incidents import RegionFeatures, WeeklyRollup
from region_risk.streaming.signals import ArticleWindows, CurrentSignals, ReplySignals
from region_risk.streaming.workbooks import WorkbookSnapshots

# Maps each stream name to its job class and source table.
STREAMS = {
    "weekly-rollup": (WeeklyRollup, "incidents"),
    "region-features": (RegionFeatures, "incidents"),
    "current-signals": (CurrentSignals, "signals"),
    "reply-signals": (ReplySignals, "responses"),
    "article-windows": (ArticleWindows, "articles"),
    "workbook-snapshots": (WorkbookSnapshots, "workbooks"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `region_risk.plans` that take ``data_dir``, keyed by name."""
    module_names = (
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
        and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """Command handlers, one public method per command. Each returns the metrics to print."""

    spark: SparkSession
    options: argparse.Namespace

    def weekly(self) -> Metrics:
        """Run sync, ingest, clean, panel, signals, merge, train, forecast and reports."""
        self._signal_store()
        results = run_weekly_pipeline(
            self._workspace(),
            self._landing(),
            self._inputs().read("responses"),
            self._boosting(),
            retrain=not self.options.no_retrain,
            renames=self._renames(),
            week_formats=self.options.week_format,
            as_trained=self.options.as_trained,
        )
        return {stage: result.figures for stage, result in results.items()}

    def from_articles(self) -> Metrics:
        """Train on the full history of the incidents and articles tables, then forecast."""
        sources = map(self._inputs().read, ("incidents", "articles", "country_aliases"))
        results = run_corpus_pipeline(self._workspace(), *sources, self._boosting())
        return {stage: result.figures for stage, result in results.items()}

    def check(self) -> Metrics:
        """Report each incoming or landed workbook as ok, unreadable or missing columns."""
        return self._deliver(incidents.validate_workbooks(self._landing()))

    def sync(self) -> Metrics:
        """Copy newly delivered workbooks to the raw folder."""
        return incidents.sync_workbooks(self._landing()).figures

    def ingest(self) -> Metrics:
        """Combine each region's latest workbook into the raw table."""
        formats = self.options.week_format
        return incidents.ingest_workbooks(
            self._workspace(), self._landing(), formats
        ).figures

    def quarantine(self) -> Metrics:
        """Ingest workbooks, parsing fallback week formats and quarantining invalid rows."""
        formats = self.options.week_format or incidents.WEEK_FORMATS
        return incidents.ingest_with_quarantine(
            self._workspace(), self._landing(), formats
        ).figures

    def clean(self) -> Metrics:
        """Clean the raw table, or the CSV files under --extracts."""
        workspace = self._workspace()
        extracts_dir = self.options.extracts
        raw = None
        if extracts_dir:
            extracts = incidents.ingest_extracts(workspace, extracts_dir).rows
            raw = normalize_week_formats(extracts, self.options.week_format)
        return incidents.clean_incidents(workspace, raw).figures

    def panel(self) -> Metrics:
        """Build the province-week panel from the clean table."""
        return incidents.build_panel(self._workspace()).figures

    def deliveries(self) -> Metrics:
        """Upsert new deliveries from the incidents table into the incremental panel."""
        store = PanelStore(self.spark, self._workspace().path("incremental_panel"))
        return upsert_deliveries(store, self._inputs().read("incidents")).figures

    def signals(self) -> Metrics:
        """Log news counts for the pending country-weeks."""
        sources = (
            self._signal_store(),
            self._workspace().panel(),
            self._inputs().read("responses"),
        )
        limits = self.options.chunk_size, self.options.max_chunks
        return signals.ingest_signals(*sources, *limits).figures

    def repair(self) -> Metrics:
        """Correct logged zero counts that later responses contradict."""
        responses = self._inputs().read("responses")
        return signals.repair_zero_signals(self._signal_store(), responses).figures

    def add_topic(self) -> Metrics:
        """Add the topic NAME to the signal log and backfill the counts already available."""
        if not self.options.name:
            raise RegionRiskError("'add-topic' needs the topic's NAME")
        responses = self._inputs().read("responses")
        return signals.add_topic(
            self._signal_store(), responses, self.options.name
        ).figures

    def article_signals(self) -> Metrics:
        """Compute signals for the latest weeks from the articles table."""
        return signals.signals_from_articles(*self._article_sources()).figures

    def backfill(self) -> Metrics:
        """Backfill the full signal history from the articles table."""
        return signals.backfill_signal_history(*self._article_sources()).figures

    def merge(self) -> Metrics:
        """Join the logged signals, or the table at --signals, to the panel."""
        workspace = self._workspace()
        path = self.options.signals
        signals_df = None
        if path:
            is_csv = path.rstrip("/").endswith(".csv")
            signals_df = (
                read_csv_log(self.spark, path)
                if is_csv
                else self.spark.read.parquet(path)
            )
        return merge.merge_signals(
            workspace, signals=signals_df, renames=self._renames()
        ).figures

    def export_csv(self) -> Metrics:
        """Write the panel and the signal log as CSV."""
        return merge.export_csv_files(self._workspace())

    def merge_csv(self) -> Metrics:
        """Merge the CSV files at --panel and --signals, or the exported ones, into CSV."""
        paths = self.options.panel, self.options.signals
        return merge.merge_csv_files(self._workspace(), *paths, self._renames()).figures

    def train(self) -> Metrics:
        """Train, evaluate and save the boosted severity model."""
        return modelling.train_boosted(
            self._workspace(), settings=self._boosting()
        ).figures

    def tune(self) -> Metrics:
        """Tune the boosted model's depth and learning rate on validation weeks, and save it."""
        workspace = self._workspace()
        param_grid = self.options.candidate or modelling.PARAM_GRID
        return modelling.tune_boosted(
            workspace, None, self._boosting(), param_grid
        ).figures

    def train_forest(self) -> Metrics:
        """Train, evaluate and save the baseline random forest."""
        return modelling.train_forest(
            self._workspace(), settings=self._forest()
        ).figures

    def train_flag(self) -> Metrics:
        """Train, evaluate and save the binary high-risk classifier."""
        return modelling.train_high_risk_classifier(
            self._workspace(), settings=self._boosting()
        ).figures

    def forecast(self) -> Metrics:
        """Forecast next week with the saved model."""
        return modelling.forecast_next_week(
            self._workspace(), self.options.as_trained
        ).figures

    def formulas(self) -> Metrics:
        """Forecast with the training formula and count forecasts the scoring formula changes."""
        return modelling.compare_formulas(self._workspace()).figures

    def explain(self) -> Metrics:
        """Write feature attributions for the saved model's latest forecasts."""
        max_error = self.options.max_error
        return modelling.explain_forecasts(
            self._workspace(), max_error=max_error
        ).figures

    def compare(self) -> Metrics:
        """Evaluate the models and two naive baselines on the same test weeks."""
        merged = self._workspace().merged()
        forest_settings = self._forest()
        return modelling.compare_models(
            merged, self._boosting(), forest_settings
        ).figures

    def walk_forward(self) -> Metrics:
        """Run walk-forward validation over the last four weeks, retraining weekly."""
        merged = self._workspace().merged()
        return modelling.walk_forward_validation(merged, self._boosting()).figures

    def reports(self) -> Metrics:
        """Publish the report series and its latest week."""
        return reports.build_reports(self._workspace()).figures

    def risk_map(self) -> Metrics:
        """Publish the stored forecast as markers for the risk map layers."""
        return reports.build_map_layers(self._workspace()).figures

    def demo(self) -> Metrics:
        """Build a demo data set from a subset of the report series."""
        return reports.build_demo_subset(self._workspace()).figures

    def dashboard(self) -> Metrics:
        """Show a week's key metrics and top ten; write its map markers to --output if set."""
        selection = Selection(
            self.options.week_index, self.options.search, self.options.only_high
        )
        markers, metrics = reports.build_dashboard_view(self._workspace(), selection)
        return metrics | (self._deliver(markers) if self.options.output else {})

    def stream(self) -> Metrics:
        """Run the streaming job NAME until caught up, or at the --every trigger interval."""
        job_class, table = self._named(STREAMS)
        stream_dir = f"{self._workspace().path('streams')}/{self.options.name}"
        stream_df = self._inputs().stream(table, self.options.files_per_batch)
        if job_class is ArticleWindows:
            job = job_class(self.spark, stream_dir, self._inputs().country_phrases())
        elif job_class is CurrentSignals:
            job = job_class(self.spark, stream_dir, get_count_columns(stream_df))
        else:
            job = job_class(self.spark, stream_dir)
        job.start(stream_df, self.options.every).awaitTermination()
        return self._deliver(job.read())

    def query(self) -> Metrics:
        """Run the predefined query NAME on the input tables."""
        query = self._named(discover_queries())
        settings = {"boosting": self._boosting(), "forest": self._forest()}
        kwargs = {
            n: settings[n] for n in inspect.signature(query).parameters if n in settings
        }
        return self._deliver(query(self.spark, self._needed("tables"), **kwargs))

    def _deliver(self, rows: DataFrame) -> Metrics:
        path = self.options.output
        if not path:
            rows.show()
            return {}
        writers = {"csv": write_csv, "jsonl": write_jsonl}
        writers.get(path.rpartition(".")[2], write_parquet)(rows, path)
        return {"output": path}

    def _named(self, choices: dict[str, Any]) -> Any:
        if self.options.name not in choices:
            raise RegionRiskError(f"NAME must be one of: {', '.join(sorted(choices))}")
        return choices[self.options.name]

    def _needed(self, option: str) -> str:
        if not getattr(self.options, option):
            raise RegionRiskError(f"'{self.options.command}' needs --{option}")
        return getattr(self.options, option)

    def _workspace(self) -> Workspace:
        return Workspace(self.spark, self._needed("workspace"))

    def _inputs(self) -> Inputs:
        return Inputs(self.spark, self._needed("tables"))

    def _signal_store(self) -> SignalStore:
        return self._inputs().signal_store(self._workspace())

    def _article_sources(self) -> tuple[Workspace, DataFrame, DataFrame, DataFrame]:
        workspace = self._workspace()
        inputs = self._inputs()
        return (
            workspace,
            workspace.panel(),
            inputs.read("articles"),
            inputs.read("country_aliases"),
        )

    def _landing(self) -> LandingArea:
        if self.options.raw or self.options.incoming:
            return FolderLanding(self.spark, self.options.incoming, self._needed("raw"))
        return self._inputs().landing(self._workspace())

    def _renames(self) -> DataFrame | None:
        return self._inputs().read("country_renames") if self.options.rename else None

    def _boosting(self) -> BoostingSettings:
        options = self.options
        return BoostingSettings(
            options.iterations, options.learning_rate, options.depth
        )

    def _forest(self) -> ForestSettings:
        return ForestSettings(self.options.trees, self.options.forest_depth)


def depth_and_rate(text: str) -> tuple[int, float]:
    """Parse a ``DEPTH,RATE`` hyperparameter candidate."""
    depth, rate = text.split(",")
    return int(depth), float(rate)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving the command list from `Commands`."""
    commands = {
        name.replace("_", "-"): method.__doc__
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="region_risk",
        description="commands:\n"
        + "\n".join(f"  {n:16} {doc}" for n, doc in commands.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("command", choices=commands, metavar="COMMAND")
    add("name", nargs="?", metavar="NAME", help="which stream, query or topic")
    add(
        "--workspace",
        help="folder in which the jobs keep their tables, models and reports",
    )
    add("--tables", help="folder of input tables, each named <table>.parquet")
    add("--master", help="Spark master; by default the one that spark-submit was given")
    add(
        "--incoming",
        action="append",
        default=[],
        help="folder of delivered workbooks; repeatable",
    )
    add(
        "--raw",
        help="folder of landed workbooks; without it the workbooks table is used",
    )
    add("--extracts", help="folder of regional CSV extracts")
    add(
        "--week-format",
        action="append",
        default=[],
        help="further date pattern; repeatable",
    )
    add("--panel", help="panel to merge, as .csv")
    add(
        "--signals",
        help="signals to merge in place of the log, as .csv or else as Parquet",
    )
    add(
        "--rename",
        action="store_true",
        help="respell countries by the country_renames table",
    )
    add(
        "--chunk-size",
        type=int,
        default=signals.CHUNK_SIZE,
        help="signal units per chunk",
    )
    add("--max-chunks", type=int, help="stop the signal run after this many chunks")
    add(
        "--iterations",
        type=int,
        default=BoostingSettings.iterations,
        help="boosting iterations",
    )
    add("--learning-rate", type=float, default=BoostingSettings.learning_rate)
    add(
        "--depth",
        type=int,
        default=BoostingSettings.max_depth,
        help="depth of boosted trees",
    )
    add(
        "--candidate",
        type=depth_and_rate,
        action="append",
        help="DEPTH,RATE to try; repeatable",
    )
    add("--trees", type=int, default=ForestSettings.trees, help="trees in the forest")
    add(
        "--forest-depth",
        type=int,
        default=ForestSettings.max_depth,
        help="their depth, up to 30",
    )
    add(
        "--as-trained",
        action="store_true",
        help="use the model's own per-capita formula",
    )
    add(
        "--max-error",
        type=float,
        default=0.0,
        help="error allowed in explanations; 0 is exact",
    )
    add(
        "--no-retrain",
        action="store_true",
        help="leave the model and the forecast as they are",
    )
    add(
        "--week-index",
        type=int,
        help="the dashboard's week, from 1; by default the newest",
    )
    add("--search", default="", help="regular expression for the dashboard's places")
    add(
        "--only-high",
        action="store_true",
        help="show only high severity on the dashboard",
    )
    add("--every", help="keep a stream running with this interval, such as '5 minutes'")
    add("--files-per-batch", type=int, help="most input files in one micro-batch")
    add(
        "--output", help="write the result here: as .csv, as .jsonl, or else as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its metrics as JSON, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    commands = Commands(build_session(options.master), options)
    try:
        with own_scratch(commands.spark):
            metrics = getattr(commands, options.command.replace("-", "_"))()
    except RegionRiskError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if metrics:
        print(json.dumps(metrics, indent=2, default=str, ensure_ascii=False))
    return 0

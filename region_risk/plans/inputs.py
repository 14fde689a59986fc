"""Input tables and the intermediate stages shared across queries."""

from pyspark.sql import DataFrame

from region_risk.jobs.signals import SignalStore
from region_risk.jobs.workspace import Workspace
from region_risk.operators.articles import country_phrases
from region_risk.operators.cleaning import clean_incidents
from region_risk.operators.features import HISTORY_FEATURES
from region_risk.operators.merge import merge_signals
from region_risk.operators.panel import build_panel
from region_risk.operators.reports import build_report_series
from region_risk.operators.signal_log import clean_signals
from region_risk.schemas import REGION_WEEK_KEY, TARGET
from region_risk.sources.files import write_parquet
from region_risk.sources.landing import TableLanding
from region_risk.sources.scratch import materialize
from region_risk.sources.tables import InputTables


class Inputs(InputTables):
    """Input tables and derived stages. Catalyst prunes a stage to the columns that a query uses."""

    def signals(self) -> DataFrame:
        """Return the valid rows of the signal log."""
        return clean_signals(self.read("signals"))

    def clean(self) -> DataFrame:
        """Return the cleaned incident rows."""
        return clean_incidents(self.read("incidents"))

    def panel(self) -> DataFrame:
        """Return the province-week panel."""
        return build_panel(self.clean())

    def merged(self) -> DataFrame:
        """Return the panel joined with the news signals."""
        return merge_signals(self.panel(), self.signals())

    def series(self) -> DataFrame:
        """Return the report series, materializing the panel as it supplies rows and centroids."""
        panel_df = materialize(self.panel())
        return build_report_series(merge_signals(panel_df, self.signals()), panel_df)

    def country_phrases(self) -> DataFrame:
        """Return the panel's country name phrases, materialized as matching reads them twice."""
        return materialize(country_phrases(self.panel(), self.read("country_aliases")))

    def merged_workspace(self, with_panel: bool = True) -> Workspace:
        """Create a modelling workspace with the full merged table and, optionally, the panel.

        Catalyst cannot prune columns across a write, so the model columns are selected first.
        """
        workspace = Workspace.temporary(self.spark)
        panel_df = self.panel().select(*REGION_WEEK_KEY, *HISTORY_FEATURES, TARGET)
        if with_panel:
            panel_df = write_parquet(panel_df, workspace.path("panel")).rows
        workspace.store_merged(merge_signals(panel_df, self.signals()))
        return workspace

    def signal_store(self, workspace: Workspace) -> SignalStore:
        """Return the workspace's signal store, seeded with any prior log, done flags and cache."""
        table_names = ["signals", "done_units", "topic_cache"]
        existing_dfs = (
            self.read(name) if self.has(name) else None for name in table_names
        )
        return SignalStore(workspace).adopt(*existing_dfs)

    def landing(self, workspace: Workspace | None = None) -> TableLanding:
        """Expose the workbooks table as a landing zone that writes new files to the workspace."""
        workspace = workspace or Workspace.temporary(self.spark)
        return TableLanding(self.read("workbooks"), workspace.path("landed"))

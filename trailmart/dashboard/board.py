"""Queries for a dashboard front end. They read the stored marts and never the raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from trailmart.dashboard.charts import CHARTS, Chart
from trailmart.dashboard.filters import LIST_COLUMNS, Selection, apply_selections
from trailmart.marts.definitions import CAMPAIGN_PURCHASES, EVENTS, MARTS, Mart
from trailmart.operators.grouping import union_with_label, union_all
from trailmart.operators.joins import broadcast_if_small, join_null_safe
from trailmart.session import run_concurrently
from trailmart.storage.scratch import materialize
from trailmart.storage.warehouse import Warehouse

_DIMENSIONS = (
    "hour",
    "page_url",
    "browser_name",
    "device_type",
    "utm_source",
    "utm_campaign",
    "geo_region_name",
)
_METRICS = ("rank", "value", "source_purchases", "share")


class Dashboard:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def mart(self, mart: Mart, selection: Selection | None = None) -> DataFrame:
        """Read a mart filtered by ``selection``. Without one, return all rows, including those with a null hour."""
        table = self.warehouse.table(mart)
        if not table.exists:
            raise FileNotFoundError(
                f"{mart.name} has not been built in {self.warehouse.root}"
            )
        return selection.apply(table.read()) if selection else table.read()

    def chart(self, chart: Chart, selection: Selection | None = None) -> DataFrame:
        return chart.compute(self.mart(chart.mart, selection))

    def export(
        self,
        chart: Chart,
        selection: Selection | None = None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Export a chart's data to CSV (all columns by default) and return the contents of the written file."""
        chart_df = self.chart(chart, selection).select(*columns)
        csv_export = self.warehouse.export(chart.name)
        csv_export.write(chart_df)
        return csv_export.read(chart_df.schema)

    def export_all(self, selection: Selection | None = None) -> DataFrame:
        """Export all nine charts concurrently and return the union of the exported data."""
        exported_dfs = run_concurrently(
            self.warehouse.spark,
            *(partial(self.export, chart, selection) for chart in CHARTS),
        )
        return _union_charts(zip(CHARTS, exported_dfs), per=())

    def view(self, selection: Selection = Selection()) -> DataFrame:
        """Union all nine charts for one selection, returning ``chart``, the dimensions, ``rank`` and ``value``."""
        return _build_charts(
            [(mart, self.mart(mart, selection)) for mart in MARTS], per=()
        )

    def views(self, selections: DataFrame, marts: Sequence[Mart] = MARTS) -> DataFrame:
        """Compute ``view`` for each row of ``selections``, limited to the charts built on ``marts``."""
        return _build_charts(
            [(mart, apply_selections(self.mart(mart), selections)) for mart in marts],
            ("filter_id",),
        )

    def picked_views(
        self, drilldown_dfs: Sequence[DataFrame], per: Sequence[str]
    ) -> DataFrame:
        """Compute the related charts for each drill-down row, keyed by ``per``, with no time range applied.

        A drill-down row holds the dimension values clicked in a chart. A mart is related if it has any of those
        dimensions, and is filtered by a null-safe join on all the dimensions it shares.
        """
        filtered_marts = []
        for drilldown_df in map(materialize, drilldown_dfs):
            for mart in MARTS:
                if join_keys := [
                    column for column in mart.key if column in drilldown_df.columns
                ]:
                    filter_values = broadcast_if_small(drilldown_df).select(
                        *per, *join_keys
                    )
                    filtered_marts.append(
                        (
                            mart,
                            join_null_safe(self.mart(mart), filter_values, join_keys),
                        )
                    )
        return _build_charts(filtered_marts, per)

    def filter_options(self) -> DataFrame:
        """Return the available values for each list filter, with the first and last hour they occur in."""
        options = [
            self.mart(mart).selectExpr(
                f"'{name}' AS list_name", f"{column} AS value", "hour"
            )
            for mart in MARTS
            for name, column in LIST_COLUMNS.items()
            if column in mart.key
        ]
        return (
            union_all(options)
            .dropna()
            .groupBy("list_name", "value")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
        )

    def hourly_activity(self, selections: DataFrame) -> DataFrame:
        """Return event and purchase counts per selection and hour."""
        return (
            apply_selections(self.mart(EVENTS), selections)
            .groupBy("filter_id", "hour")
            .agg(
                F.sum("total_event_count").alias("events"),
                F.sum("buy_cnt").alias("purchases"),
            )
        )

    def campaign_purchases(self, selections: DataFrame) -> DataFrame:
        """Return purchase counts per selection, source and campaign."""
        return (
            apply_selections(self.mart(CAMPAIGN_PURCHASES), selections)
            .groupBy("filter_id", "utm_source", "utm_campaign")
            .agg(F.sum("cnt").alias("purchases"))
        )

    def cross_filter(self, selections: DataFrame) -> DataFrame:
        """Return the matching row count and the sum of the primary measure per selection and mart."""

        def get_filtered_measures(mart: Mart) -> DataFrame:
            filtered_df = apply_selections(self.mart(mart), selections).selectExpr(
                "filter_id", f"{mart.measure} AS measure"
            )
            return filtered_df.unionByName(
                selections.select("filter_id"), allowMissingColumns=True
            )

        return (
            union_with_label(
                {mart.name: get_filtered_measures(mart) for mart in MARTS}, "mart"
            )
            .groupBy("filter_id", "mart")
            .agg(
                expr("count(measure) AS rows_kept"),
                expr("coalesce(sum(measure), 0) AS total"),
            )
        )


def _build_charts(
    filtered_marts: Sequence[tuple[Mart, DataFrame]], per: Sequence[str]
) -> DataFrame:
    chart_results = [
        (chart, chart.values(df, per))
        for chart in CHARTS
        for mart, df in filtered_marts
        if chart.mart is mart
    ]
    return _union_charts(chart_results, per)


def _union_charts(
    chart_results: Iterable[tuple[Chart, DataFrame]], per: Sequence[str]
) -> DataFrame:
    combined_df = union_all(
        df.withColumnRenamed(chart.value, "value").withColumn("chart", lit(chart.name))
        for chart, df in chart_results
    )
    return combined_df.select(
        *per,
        "chart",
        *(name for name in (*_DIMENSIONS, *_METRICS) if name in combined_df.columns),
    )

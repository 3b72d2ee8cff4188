"""Full mart rebuilds. A mart keeps its old data until the new version is completely written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from trailmart.clickstream import Clickstream
from trailmart.marts.definitions import JOURNEY_ORDER, MARTS, Mart
from trailmart.schemas import RAW_TABLES
from trailmart.session import run_concurrently
from trailmart.storage.scratch import materialize, scratch_scope
from trailmart.storage.versions import NO_POSITION
from trailmart.storage.warehouse import Warehouse

_PAGE_COLUMNS = ("page_url_path", "utm_source", "utm_campaign")
_EVENT_COLUMNS = ("click_id", *JOURNEY_ORDER, "hour", "browser_name")


class _MaterializedClickstream(Clickstream):
    """A clickstream that materializes the event join and device deduplication, the bulk of every mart's work."""

    def __init__(self, spark: SparkSession, raw: Clickstream):
        # Open all tables up front to pin the files that every mart is built from.
        tables = {table: raw.table(table) for table in RAW_TABLES}
        super().__init__(lambda table: tables[table])
        self._pairs, self.devices, self.hot_clicks, self.hot_users = run_concurrently(
            spark,
            lambda: materialize(
                raw.pairs(*_PAGE_COLUMNS).select(
                    *_EVENT_COLUMNS, *_PAGE_COLUMNS, "copies"
                )
            ),
            lambda: materialize(raw.devices),
            lambda: raw.hot_clicks,
            lambda: raw.hot_users,
        )

    def pairs(
        self, *page_columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        pairs = self._pairs if where is None else self._pairs.filter(where)
        return pairs.select(*_EVENT_COLUMNS, *page_columns, "copies")

    def for_reuse(self, pairs: DataFrame) -> DataFrame:
        return pairs


def shared_by(
    spark: SparkSession, raw: Clickstream, marts: Sequence[Mart]
) -> Clickstream:
    """Return ``raw``, with shared intermediate results materialized if more than one mart will read it."""
    return _MaterializedClickstream(spark, raw) if len(marts) > 1 else raw


def rebuild_mart(
    warehouse: Warehouse, raw: Clickstream, mart: Mart, load: int = NO_POSITION
) -> DataFrame:
    """Overwrite one mart and return the stored result. ``load`` is the raw load that ``raw`` reflects."""
    table = warehouse.table(mart)
    table.overwrite(mart.build(raw), load)
    return table.read()


def rebuild_marts(
    warehouse: Warehouse,
    raw: Clickstream,
    load: int = NO_POSITION,
    marts: Sequence[Mart] = MARTS,
) -> None:
    """Rebuild the marts concurrently from a single snapshot of the raw tables."""
    with scratch_scope():
        shared_raw = shared_by(warehouse.spark, raw, marts)
        run_concurrently(
            warehouse.spark,
            *(
                partial(rebuild_mart, warehouse, shared_raw, mart, load)
                for mart in marts
            ),
        )


def refresh_marts(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> None:
    """Rebuild the marts from the latest snapshot of the warehouse's raw tables."""
    load = warehouse.raw.latest_load
    rebuild_marts(warehouse, warehouse.raw.snapshot(load), load, marts)

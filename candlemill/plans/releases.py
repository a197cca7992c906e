"""Permanent views that expose the staged history tables and the marts to plain SQL.

Each view is swapped by a single statement, so it always shows one complete release, even during a
refresh or after an interrupted run. Querying the views does not require this library.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from candlemill.functions.times import to_utc
from candlemill.markets import CRYPTO, FEEDS, MARKET, Feed
from candlemill.plans.marts import build_daily_bars, build_movers
from candlemill.schemas import MEASURES
from candlemill.sources import layouts
from candlemill.sources.tables import Layout, Table, Warehouse

STAGING_VIEWS = {MARKET: "stg_ohlcv", CRYPTO: "crypto_stg_ohlcv"}
MOVER_VIEWS = {MARKET: "top_movers", CRYPTO: "crypto_top_movers"}
DAILY_VIEW = "agg_daily_ohlcv"


def define_staging_view(
    warehouse: Warehouse, feed: Feed, history: str, cutoff: datetime | None = None
) -> str:
    """Define ``operators.staging.stage_bars`` as a permanent view over the relation ``history``."""
    measures_sql = ", ".join(
        f"CASE WHEN abs(double({name})) < double('Infinity') THEN double({name}) END AS {name}"
        for name in MEASURES
    )
    ts_sql = "CAST(timestamp AS TIMESTAMP)"
    date_sql = f"date_from_unix_date(int(floor(unix_seconds({ts_sql}) / 86400)))"
    if "trade_date" in warehouse.spark.sql(f"SELECT * FROM {history}").columns:
        date_sql = "trade_date"
    cutoff_filter = (
        f"{ts_sql} < TIMESTAMP'{to_utc(cutoff).isoformat()}'" if cutoff else "true"
    )
    view_name = warehouse.qualified(STAGING_VIEWS[feed])
    warehouse.define_view(
        view_name,
        f"SELECT seq, {ts_sql} AS ts, symbol, {measures_sql}, category, {date_sql} AS trade_date"
        f" FROM {history} WHERE {cutoff_filter}",
    )
    return view_name


def publish_release(
    histories: Mapping[Feed, str], warehouse: Warehouse, cutoff: datetime | None = None
) -> None:
    """Publish both staging views and the three marts, limited to bars before ``cutoff`` if given.

    ``histories`` maps each feed to a permanent SQL relation. Each release fully replaces the last.
    """

    def create_backing_table(layout: Layout, view: str) -> Table:
        return warehouse.table(
            replace(layout, name=f"stored_{view}", view=view)
        ).create()

    warehouse.create()
    for feed, history in histories.items():
        staged = warehouse.spark.table(
            define_staging_view(warehouse, feed, history, cutoff)
        )
        movers_mart = create_backing_table(layouts.top_movers(feed), MOVER_VIEWS[feed])
        build_movers(staged, movers_mart, feed)
        movers_mart.expose()
        if feed == MARKET:
            daily_mart = create_backing_table(layouts.DAILY_BARS, DAILY_VIEW)
            build_daily_bars(staged, daily_mart)
            daily_mart.expose()


def expose_warehouse(warehouse: Warehouse) -> None:
    """Create views over the hot table, history tables and marts that reflect all later writes."""
    for layout in (
        layouts.HOT_BARS,
        layouts.DAILY_BARS,
        *map(layouts.top_movers, FEEDS),
    ):
        warehouse.table(layout).create().expose()
    for feed in FEEDS:
        history = warehouse.table(layouts.history(feed)).create()
        define_staging_view(warehouse, feed, history.expose())

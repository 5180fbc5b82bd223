"""Sinks: idempotent merge, atomic snapshots, date-partitioned appends, CSV round trip."""

from __future__ import annotations

import os
import tempfile

from cambio import schemas
from cambio.operators.ingest import merge_bars
from cambio.sources import sinks
from cambio.sources.tables import scan_bars, scan_landings, table_path
from tests.compare import rows_of_spark


def test_merge_twice_changes_nothing(spark, sf001):
    stored = scan_bars(spark, table_path(sf001, "fx_hourly_bars"))
    raw = scan_landings(spark, table_path(sf001, "fx_hourly_raw"))
    once = merge_bars(stored, raw)
    twice = merge_bars(once, raw)
    assert sorted(rows_of_spark(once)[1]) == sorted(rows_of_spark(twice)[1])
    assert once.count() == once.select("ticker", "time").distinct().count()


def test_reader_sees_only_committed_snapshots(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="cambio-snap-"), "bars")
    assert sinks.read_replaced(spark, root, schemas.BARS).count() == 0
    stored = scan_bars(spark, table_path(sf001, "fx_hourly_bars"))
    first = sinks.replace_table(stored.limit(10), root)
    # A half-written snapshot has no commit marker and must stay invisible.
    os.makedirs(os.path.join(root, "v=999999999999999-unfinished"))
    assert sinks.live_snapshot(spark, root) == first
    assert sinks.read_replaced(spark, root, schemas.BARS).count() == 10
    second = sinks.replace_table(stored, root)
    assert sinks.live_snapshot(spark, root) == second
    assert sinks.read_replaced(spark, root, schemas.BARS).count() == stored.count()


def test_appends_partition_by_utc_date(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="cambio-append-"), "bars")
    stored = scan_bars(spark, table_path(sf001, "fx_hourly_bars"))
    sinks.append_bars(stored, folder)
    sinks.append_bars(stored, folder)
    back = sinks.read_partitioned(spark, folder, schemas.BARS)
    assert back.count() == 2 * stored.count()
    days = {d for d in os.listdir(folder) if d.startswith("date=")}
    assert len(days) == stored.selectExpr("to_date(time)").distinct().count()

"""Forecasts refreshed by the minute stream: a new one whenever a modelled ticker gets a bar.

The newest bars of each ticker are kept as streaming state, as many as the network needs, so
a batch reads no history.  Per bar the earliest landing counts, as in the ingest stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cambio import schemas
from cambio.operators import forecast
from cambio.operators.features import N_IN
from cambio.streaming.ingest import timely_bars
from cambio.streaming.upkeep import write_batch_once

STEPS = N_IN + 1

#: A bar in the state: its time, when it landed, then its values in tie-break order.
_FIELDS = ["time_us", "created_us", *schemas.VALUE_PRIORITY]
_FEATURES = [_FIELDS.index(c) for c in schemas.FEATURES]
_TAIL = "ticker string, time_us bigint, created_us bigint, " + ", ".join(f"{c} double" for c in schemas.FEATURES)


def merge_tail(held: np.ndarray, new: np.ndarray, steps: int, open_us: int) -> tuple[np.ndarray, bool]:
    """The newest bars after more landings came in, and whether one of these counts.

    Keeps ``steps`` bars with all features and every bar among them.  Older bars without a
    feature stay only while another landing of them may come, within ``open_us``.
    """
    rows = np.concatenate([held, new])
    order = np.lexsort([*(-rows[:, i] for i in range(rows.shape[1] - 1, 1, -1)), rows[:, 1], rows[:, 0]])
    first = np.concatenate([[True], np.diff(rows[order, 0]) != 0])
    order = order[first]
    whole = ~np.isnan(rows[order][:, _FEATURES]).any(axis=1)
    needed = np.cumsum(whole[::-1])[::-1] <= steps
    kept = order[needed & (whole | (rows[order, 0] >= rows[:, 1].max() - open_us))]
    return rows[kept], bool((kept >= len(held)).any())


def _keep_tail(steps: int, open_us: int):
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        width = len(_FIELDS)
        bars = np.array(state.get[0] if state.exists else [], dtype=np.float64).reshape(-1, width)
        changed = False
        for chunk in chunks:
            bars, counts = merge_tail(bars, chunk[_FIELDS].to_numpy(dtype=np.float64), steps, open_us)
            changed |= counts
        state.update((bars.ravel().tolist(),))
        whole = bars[~np.isnan(bars[:, _FEATURES]).any(axis=1)]
        if changed and len(whole) >= steps:
            out = pd.DataFrame(whole[:, _FEATURES], columns=schemas.FEATURES)
            out.insert(0, "created_us", np.int64(bars[:, 1].max()))
            out.insert(0, "time_us", whole[:, 0].astype(np.int64))
            out.insert(0, "ticker", key[0])
            yield out

    return run


def newest_bars(landings: DataFrame, grain: timedelta, lateness: timedelta, steps: int = STEPS) -> DataFrame:
    """The ``steps`` newest complete bars of every ticker that a micro-batch brought a bar for."""
    bars = timely_bars(landings, grain, lateness).select(
        "ticker",
        F.unix_micros("time").alias("time_us"),
        F.unix_micros("created_at").alias("created_us"),
        *[F.col(c).cast("double").alias(c) for c in schemas.VALUE_PRIORITY],
    )
    open_us = int((grain + lateness) / timedelta(microseconds=1))
    return bars.groupBy("ticker").applyInPandasWithState(
        _keep_tail(steps, open_us), _TAIL, "bars array<double>", "append", GroupStateTimeout.NoTimeout
    )


def stream_forecasts(
    landings: DataFrame, models: DataFrame, bc, out: str, checkpoint: str,
    grain: timedelta, lateness: timedelta, trigger: dict | None = None,
):
    """Start the stream of forecasts; returns the ``StreamingQuery``.

    ``prediction_time`` is the newest landing among a batch's bars, so a replayed batch makes
    the same rows, which are written once, to ``<out>/batch_id=<id>``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        tails = batch.persist()
        newest = tails.agg(F.max("created_us")).first()[0]
        if newest is not None:
            as_of = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=newest)
            series = tails.withColumn("time", F.timestamp_micros("time_us"))
            write_batch_once(forecast.forecast_latest(series, models, bc, as_of), f"{out}/batch_id={batch_id}")
        tails.unpersist()

    modelled = landings.join(F.broadcast(models.select("ticker")), "ticker", "left_semi") if bc is not None else landings
    return (
        newest_bars(modelled, grain, lateness)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

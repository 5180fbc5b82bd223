"""Live triangle tests: the cycles of every minute, kept up to date as its bars arrive.

Whenever the ingest stream has stored new bars, the minutes they belong to are tested again
with all bars that they have by now.  A minute's rows are stored together, as the newest
version of that minute, so a bar that arrives late or in a second, better version replaces
what was said before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio import schemas
from cambio.operators import aligned
from cambio.operators.dedupe import first_landing
from cambio.streaming.upkeep import newest_version, read_touched_dates, store_version

#: Minutes as stored: all rows of a minute in one array.
ROWS = "rows"


def flagged_cycles(bars: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Cycles (smallest-code rotation) whose spread exceeds the threshold."""
    flagged = aligned.filter_opportunities(aligned.complete_cycle_scan(bars, threshold))
    return flagged.drop("arbitrage_result")


def retest_minutes(sink: str, table: str, find: Callable[[DataFrame], DataFrame]):
    """A callback for ``stream_ingest`` that tests the batch's minutes anew and stores the rows.

    ``find`` turns the bars of some minutes into rows with a ``time``.
    """

    def run(new: DataFrame, batch_id: int) -> None:
        minutes = new.select("time").distinct().persist()
        stored = read_touched_dates(new.sparkSession, sink, schemas.BARS, minutes)
        bars = first_landing(stored.select(*schemas.BAR_COLUMNS).join(minutes, "time", "left_semi")).persist()
        rows = find(bars)
        packed = rows.groupBy("time").agg(F.collect_list(F.struct(*[c for c in rows.columns if c != "time"])).alias(ROWS))
        store_version(minutes.join(packed, "time", "left"), table, batch_id)
        bars.unpersist()
        minutes.unpersist()

    return run


def read_minutes(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every minute as last tested; ``schema`` starts with ``time``."""
    packed = T.StructType([schema["time"], T.StructField(ROWS, T.ArrayType(T.StructType(schema.fields[1:])))])
    return newest_version(spark, table, packed, ["time"]).select("time", F.inline(ROWS))

"""Declared schemas of every table the engine reads or writes."""

from pyspark.sql import types as T

#: Vendor aggregate as landed by a poll (minute or hourly).
RAW_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

#: Stored bar table (minute or hourly).  ``avg_volume_weight`` is the vendor VWAP.
BARS = T.StructType(
    [
        T.StructField("opening_price", T.DoubleType()),
        T.StructField("highest_price", T.DoubleType()),
        T.StructField("lowest_price", T.DoubleType()),
        T.StructField("closing_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("avg_volume_weight", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
    ]
)

BAR_COLUMNS = [f.name for f in BARS.fields]

#: Bars of a coarser grain, with the number of minutes behind each.
RESAMPLED = T.StructType(
    [BARS["ticker"], BARS["time"], *BARS.fields[:7], T.StructField("n_minutes", T.LongType())]
)

#: The six model inputs, in the fixed feature order.
FEATURES = [
    "closing_price",
    "highest_price",
    "lowest_price",
    "opening_price",
    "volume",
    "avg_volume_weight",
]

#: Tie-break order after the recency column when one row per (ticker, time) is kept.
VALUE_PRIORITY = [
    "closing_price",
    "volume",
    "avg_volume_weight",
    "opening_price",
    "highest_price",
    "lowest_price",
    "transactions",
]

#: Raw field -> stored column.
RAW_TO_BAR = {
    "open": "opening_price",
    "high": "highest_price",
    "low": "lowest_price",
    "close": "closing_price",
    "volume": "volume",
    "vwap": "avg_volume_weight",
    "transactions": "transactions",
}

_VEC = T.ArrayType(T.DoubleType())

#: One forecasting network per ticker.
MODELS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("config", T.StringType()),
        T.StructField("weights", T.MapType(T.StringType(), _VEC)),
        T.StructField("feature_mean", _VEC),
        T.StructField("feature_sd", _VEC),
        T.StructField("target_mean", _VEC),
        T.StructField("target_sd", _VEC),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

#: Arbitrage snapshot table; ticker1..3 hold currency codes.
ARBITRAGE = T.StructType(
    [
        T.StructField("ticker1", T.StringType()),
        T.StructField("ticker2", T.StringType()),
        T.StructField("ticker3", T.StringType()),
        T.StructField("arbitrage_value", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

#: Flagged triangles of single minutes.
OPPORTUNITIES = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        *[T.StructField(f"ticker{i}", T.StringType()) for i in (1, 2, 3)],
        *[T.StructField(f"rate{i}", T.DoubleType()) for i in (1, 2, 3)],
        T.StructField("spread", T.DoubleType()),
    ]
)

#: The best cycles of single minutes.
TOP_CYCLES = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("arbitrage_value", T.DoubleType()),
    ]
)

#: Prediction table, one three-horizon row per ticker and run.
PREDICTIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price_1", T.DoubleType()),
        T.StructField("price_2", T.DoubleType()),
        T.StructField("price_3", T.DoubleType()),
        T.StructField("prediction_time", T.TimestampType()),
        T.StructField("bar_time", T.TimestampType()),
    ]
)

#: Supervised training example.
EXAMPLES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("sequence", T.ArrayType(_VEC)),
        T.StructField("target", _VEC),
        T.StructField("target_scaled", _VEC),
    ]
)

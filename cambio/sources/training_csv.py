"""Training examples as headed CSV, one file per ticker, vectors as bracketed text.

CSV has no array type, so vectors are written as JSON arrays (``[[...],[...]]``).
Doubles are printed in their shortest round-trip form, so reading them back with
``from_json`` restores every value exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Microsecond timestamps with offset, both when writing and when reading.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("target_scaled", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]
)


def export_training_csv(examples: DataFrame, location: str) -> None:
    """Write ``ticker=<ticker>/part-*.csv`` with a header row, one file per ticker.

    A ticker's rows go to one writer so each ticker gets a single file, ordered by
    time; the write streams rows, so a large ticker costs time, not memory.
    """
    out = examples.select(
        "ticker",
        "time",
        F.to_json("sequence").alias("sequence"),
        F.to_json("target").alias("target"),
        F.to_json("target_scaled").alias("target_scaled"),
    )
    (
        out.repartition("ticker")
        .sortWithinPartitions("ticker", "time")
        .write.mode("errorifexists")
        .partitionBy("ticker")
        .option("header", True)
        .option("timestampFormat", TIME_FORMAT)
        .csv(location)
    )


def read_training_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported files with a declared schema and parse the vectors."""
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("timestampFormat", TIME_FORMAT)
        .csv(location)
    )
    vec = T.ArrayType(T.DoubleType())
    return raw.select(
        "ticker",
        "time",
        F.from_json("sequence", T.ArrayType(vec)).alias("sequence"),
        F.from_json("target", vec).alias("target"),
        F.from_json("target_scaled", vec).alias("target_scaled"),
    )

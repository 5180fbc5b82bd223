"""Named jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
``fx_minute_raw``, ``fx_hourly_raw``, ``fx_hourly_bars`` and ``forecast_models`` as
``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs that write
(appends, model tables, streams) put their output in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

"""cambio: currency-pair price analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that handles all
tickers in one plan.  Sub-packages:

* ``functions`` - column expressions (ticker parsing, epoch conversion, cycle maths).
* ``sources``   - declared-schema readers, landing validation and table sinks.
* ``operators`` - deduplication, filters, aggregates, triangle arbitrage,
  feature windows, forecasting.
* ``streaming`` - Structured Streaming ingest and live arbitrage.
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"

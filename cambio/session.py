"""Session helpers: UTC handling and shared folders for lineage cuts and run outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Dates, windows and ISO text are defined in UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming checkpoints, lineage cuts and job outputs all live under it, so they
    survive the loss of any executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared folder; give it a fresh scratch one.
        import tempfile

        root = tempfile.mkdtemp(prefix="cambio-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cambio/{name}/{uuid.uuid4().hex}"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The package is zipped in memory, written once per session to the shared
    checkpoint folder through the Hadoop file system API, and added with
    ``addPyFile``.  Clusters that install the package on their executors can skip
    this by setting ``cambio.shipCode`` to ``false``.
    """
    import hashlib
    import io
    import os
    import zipfile

    if spark.conf.get("cambio.shipCode", "true").lower() == "false":
        return
    if spark.conf.get("cambio.shippedCode", None):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/cambio/code/cambio-{digest}.zip"
    from cambio.sources.fs import write_bytes_once

    write_bytes_once(spark, target, data)
    spark.sparkContext.addPyFile(target)
    spark.conf.set("cambio.shippedCode", target)


def stage(df, name: str):
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where a plan branches: without it each branch would rescan and reshuffle
    its whole input, because column pruning makes the branches differ and Spark
    cannot share their exchanges.  The copy also cuts the lineage, so a lost
    executor never forces recomputation from the raw tables.  Results may go on
    reading it lazily, so it is removed when the application ends.
    """
    from cambio.sources.fs import delete_at_end

    spark = df.sparkSession
    location = run_folder(spark, f"stage/{name}")
    df.write.parquet(location)
    delete_at_end(spark, location)
    return spark.read.schema(df.schema).parquet(location)


def broadcast_if_small(df, max_rows: int):
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The count reads at most ``max_rows + 1`` rows, so the check is cheap for the
    small tables it is meant for.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

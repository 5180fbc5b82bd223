"""Secret scans over versioned texts, with a ledger of what has been scanned already.

Every version of a text is addressed by the SHA-256 of its content.  Only contents that the
ledger doesn't list for the current rule version are scanned, each once, however many
versions and paths hold them.  Findings are added to the ledger and joined back to every
version.  A rerun over a grown history therefore reads the new texts' content only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import read
from cambio.session import run_folder, stage
from cambio.sources.fs import delete_at_end, exists

#: Raise this when a rule changes, so that the ledger's contents are scanned anew.
RULE_VERSION = 1

#: Kind, pattern, and the least length of the pattern's last group (or of the whole match).
#: Matches are taken from left to right without overlap; those that are too short are dropped.
RULES: list[tuple[str, str, int]] = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]+", 24),
    ("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 1),
    ("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
]

_FINDINGS = "array<struct<kind: string, start: long, end: long>>"
_LEDGER = f"blob string, rule_version int, findings {_FINDINGS}"


def _compiled() -> list[tuple[str, re.Pattern, int]]:
    """The rules; runs of a single class are searched at their least length, which finds the same."""
    quick = {"hex": r"[0-9a-f]{24,}"}
    return [(k, re.compile(quick.get(k, p), re.ASCII), n) for k, p, n in RULES]


def find_secrets(text: str, rules: list[tuple[str, re.Pattern, int]] | None = None) -> list[dict]:
    """Spans of secrets in characters, by start and then in the order of the rules."""
    found = []
    for rank, (kind, pattern, least) in enumerate(rules or _compiled()):
        for m in pattern.finditer(text):
            value = m.span(pattern.groups)
            if value[1] - value[0] >= least:
                found.append((m.start(), rank, m.end(), kind))
    return [{"kind": k, "start": a, "end": b} for a, _, b, k in sorted(found)]


def _scan(version: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _compiled()
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [find_secrets(t.as_py() or "", rules) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("blob"),
                    pa.array([version] * len(found), pa.int32()),
                    pa.array(found, spans),
                ],
                ["blob", "rule_version", "findings"],
            )

    return run


def scan_versions(versions: DataFrame, ledger: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """Findings of every version of every text: ``doc_id``, ``blob``, ``findings``.

    ``versions`` has ``doc_id`` (a path, or whatever names the text) and ``text``; a null text
    is empty.  ``ledger`` is a folder that keeps ``blob, rule_version, findings`` between
    runs; it is created if absent and only ever appended to.  Repeated rows are returned as
    often as they came.
    """
    spark = versions.sparkSession
    texts = versions.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("blob", F.sha2("text", 256))
    blobs = stage(texts.select("doc_id", "blob"), "blobs")
    # One version stands for each content, so that its text is fetched once.
    carriers = blobs.groupBy("blob").agg(F.min("doc_id").alias("carrier"))
    if exists(spark, ledger):
        scanned = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version)
        carriers = carriers.join(scanned, "blob", "left_anti")
    (
        texts.join(
            carriers.withColumnRenamed("blob", "unseen"),
            F.col("doc_id").eqNullSafe(F.col("carrier")) & (F.col("blob") == F.col("unseen")),
            "left_semi",
        )
        .select("blob", "text")
        .mapInArrow(_scan(rule_version), _LEDGER)
        .write.mode("append")
        .parquet(ledger)
    )
    findings = (
        spark.read.schema(_LEDGER)
        .parquet(ledger)
        .where(F.col("rule_version") == rule_version)
        .where(F.size("findings") > 0)
        .dropDuplicates(["blob"])  # a blob under two rows of one id, or of runs side by side
        .select("blob", "findings")
    )
    return blobs.join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings")
    )


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the basic kinds, and all spans.

    Without a ``ledger`` the run starts a new one and drops it when the application ends.
    """
    docs = read(spark, data_dir, "documents")
    place = ledger or run_folder(spark, "secret_ledger")
    found = scan_versions(docs, place)
    if ledger is None:
        delete_at_end(spark, place)
    basic = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )

"""Exact deduplication by composable polynomial fingerprints, confirmed chunk by chunk.

A fingerprint is the polynomial hash of a text's UTF-8 bytes modulo two primes.  It is put
together from hashes of short chunks: the hash of a text is the sum of its chunks' hashes,
each shifted by the base to the power of the bytes before it.  Chunks are therefore hashed
in any order and with bounded memory, however long a text is.

Texts with equal fingerprints and lengths are then compared themselves, in chunks: over a
group of equal fingerprints, the smallest and largest chunk at every position must agree.
Spark combines minima and maxima before it shuffles, so a text repeated a million times
travels once per task.  Groups that differ somewhere are split by content address.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import pieces, read
from cambio.llm.words import text_bytes
from cambio.session import stage

#: The two prime moduli, below 2**31 so that products of residues fit 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)
#: Bytes hashed as one chunk.
CHUNK = 1 << 16
#: Bytes compared at a time when texts with equal fingerprints are checked.
COMPARED_BYTES = 1 << 16

_TABLES: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _geometric(base: int, n: int, prime: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    for i in range(1, n):
        out[i] = int(out[i - 1]) * base % prime
    return out


def _tables(prime: int, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base below CHUNK, their inverses, and powers of base**CHUNK."""
    if prime not in _TABLES:
        _TABLES[prime] = (
            _geometric(base, CHUNK, prime),
            _geometric(pow(base, -1, prime), CHUNK, prime),
            _geometric(pow(base, CHUNK, prime), (1 << 31) // CHUNK, prime),
        )
    return _TABLES[prime]


def polynomial_hashes(
    data: np.ndarray, offsets: np.ndarray, prime: int, base: int
) -> np.ndarray:
    """Hash of every text ``data[offsets[i]:offsets[i + 1]]``: sum of (byte + 1) * base**position."""
    up, down, far = _tables(prime, base)
    p = np.uint64(prime)
    total = np.zeros(len(offsets) - 1, dtype=np.uint64)
    for start in range(0, len(data), CHUNK):
        block = data[start : start + CHUNK].astype(np.uint64) + np.uint64(1)
        lo, hi = np.searchsorted(offsets, [start, start + len(block)], side="right")
        # Chunks begin where the block does and where a text does.
        at = np.unique(np.concatenate([[start], offsets[lo:hi]]))
        at = at[at < start + len(block)]
        owner = np.searchsorted(offsets, at, side="right") - 1
        chunk = np.add.reduceat(block * up[: len(block)], at - start) % p
        chunk = chunk * down[at - start] % p
        shift = at - offsets[owner]
        chunk = chunk * up[shift % CHUNK] % p * far[shift // CHUNK] % p
        total[owner] = (total[owner] + chunk) % p
    return total


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, offsets = text_bytes(batch.column("text"))
        high, low = (polynomial_hashes(data, offsets, p, b) for p, b in zip(PRIMES, BASES))
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array((high << np.uint64(31) | low).astype(np.int64)),
                pa.array(
                    [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])],
                    pa.string(),
                ),
            ],
            ["doc_id", "n_bytes", "fingerprint", "text_sha256"],
        )


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, fingerprint, text_sha256`` of every row; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprint, "doc_id long, n_bytes long, fingerprint long, text_sha256 string"
    )


def colliding(docs: DataFrame, prints: DataFrame, chunk_bytes: int = COMPARED_BYTES) -> DataFrame:
    """The ``(n_bytes, fingerprint)`` that different texts share, found by comparing the texts."""
    key = ["n_bytes", "fingerprint"]
    repeated = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND n_bytes > 0")
    members = prints.select("doc_id", *key).join(repeated.select(*key), key, "left_semi")
    whole = F.col("text").cast("string").cast("binary")
    chunk = F.transform(
        F.sequence(F.lit(0), ((F.octet_length("whole") - 1) / chunk_bytes).cast("int")),
        lambda i: F.substring(F.col("whole"), i * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("text_id"), whole.alias("whole")).where(
        "octet_length(whole) > 0"
    )
    return (
        members.join(texts, F.col("doc_id").eqNullSafe(F.col("text_id")))
        .where(F.octet_length("whole") == F.col("n_bytes"))
        .select(*key, F.posexplode(chunk).alias("position", "chunk"))
        .groupBy(*key, "position")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least <> most")
        .select(*key)
        .distinct()
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` of each group.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``doc_id`` that stays),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text equals an empty one.  A null
    ``doc_id`` is smaller than any other.  Rows that repeat both the id and the text of the
    one that stays are the same document and are marked like it.
    """
    prints = stage(fingerprints(docs), "fingerprints")
    key = ["n_bytes", "fingerprint"]
    clashes = stage(colliding(docs, prints), "fingerprint_clashes")
    if not clashes.isEmpty():
        # Different texts met in one fingerprint; their content address tells them apart.
        clash = clashes.withColumn("clash", F.lit(True))
        prints = prints.join(clash, key, "left").withColumn(
            "part", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")
        )
    else:
        prints = prints.withColumn("part", F.lit(""))
    key = [*key, "part"]
    groups = prints.groupBy(*key).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return prints.join(groups, key).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))

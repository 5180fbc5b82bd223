"""Removal of passages that an earlier document already holds.

A passage counts as repeated when ``width`` consecutive words occur again.  The work is
three steps:

1. Workers hash every window of ``width`` words (Rabin-Karp over word hashes), and deal
   the hashes into slices of the hash space.  Hashes travel packed, a few thousand to a row.
2. Each slice finds the smallest document that holds each hash.  Every other holder is told
   which of its windows are repeats, by one packed row per slice and block of documents.
3. Blocks of documents meet what they were told.  Each document marks the words under those windows, and under windows that it repeats
   itself.  Overlapping windows merge into maximal intervals, which are removed.

A worker sends each hash once per piece of text that it reads, whatever the number of
documents there that share it, so a passage found everywhere doesn't fill its slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import pieces, read
from cambio.llm.words import SEPARATORS, hash_words, text_bytes, window_hashes

#: Words in a window.
WIDTH = 20
#: Bytes of text in a block of documents, and those whose window hashes make up one slice of
#: the hash space; bounds what a task holds at a time.
PART_BYTES = 16 << 20

_FOUND = "slice int, found boolean, holders binary, hashes binary"
_TOLD = "block int, holders binary, hashes binary"


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with equal-ranked bytes side by side, which shuffle compression likes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: list[bytes], dtype: type) -> np.ndarray:
    parts = [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(dtype).ravel() for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _first_holder(hashes: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by hash; return hashes, holders, group starts and each group's smallest holder."""
    order = np.argsort(hashes)
    hashes, holders = hashes[order], holders[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes, holders, starts, np.minimum.reduceat(holders, starts)


def _windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie within one text, and the index of that text."""
    hashes = window_hashes(words, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[: len(hashes)] == text[width - 1 :] if len(hashes) else np.zeros(0, bool)
    return hashes[whole], text[: len(hashes)][whole]


def _by_part(part: np.ndarray, holders: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
    """One packed row per part that occurs: part, holders, hashes."""
    order = np.argsort(part, kind="stable")
    part, holders, hashes = part[order], holders[order], hashes[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if b > a:
            yield int(part[a]), _pack(holders[a:b]), _pack(hashes[a:b])


def _deal(width: int, slices: int):
    """Hash the windows of each piece of text and deal them into slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            hashes, text = _windows(*hash_words(*text_bytes(batch.column("text"))), width)
            if not len(hashes):
                continue
            hashes, holders, starts, least = _first_holder(hashes, ids[text])
            part = ((hashes[starts] >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            out = [(p, False, *rest) for p, *rest in _by_part(part, least, hashes[starts])]
            later = holders != np.repeat(least, np.diff(np.append(starts, len(hashes))))
            late = _by_part(holders[later] % slices, holders[later], hashes[later])
            out += [(p, True, *rest) for p, *rest in late]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(column, kind)
                    for column, kind in zip(zip(*out), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))
                ],
                ["slice", "found", "holders", "hashes"],
            )

    return run


def _tell(blocks: int):
    """The windows of one slice that a smaller document holds too, packed per block of documents."""

    def run(table: pa.Table) -> pa.Table:
        known = table.column("found").to_numpy()
        holders, hashes = (table.column(c).to_pylist() for c in ("holders", "hashes"))
        pick = lambda rows, found, dtype: _unpack([r for r, k in zip(rows, known) if k == found], dtype)
        late_by, late = pick(holders, True, np.int64), pick(hashes, True, np.uint64)
        if not known.all():
            h, by, starts, least = _first_holder(
                pick(hashes, False, np.uint64), pick(holders, False, np.int64)
            )
            later = by != np.repeat(least, np.diff(np.append(starts, len(h))))
            late_by, late = np.append(late_by, by[later]), np.append(late, h[later])
        rows = list(_by_part(late_by % blocks, late_by, late))
        block, *packed = zip(*rows) if rows else ((), (), ())
        return pa.table(
            {
                "block": pa.array(block, pa.int32()),
                "holders": pa.array(packed[0], pa.binary()),
                "hashes": pa.array(packed[1], pa.binary()),
            }
        )

    return run


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Maximal intervals ``[start, end)`` of words under windows that begin at ``starts``."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    cut = np.flatnonzero(np.diff(starts) > width)
    return np.stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + width], 1)


def without(raw: np.ndarray, intervals: np.ndarray) -> bytes:
    """The words outside ``intervals``, joined by single spaces."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~SEPARATORS[raw]
    edge = np.diff(inside)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    keep = np.ones(len(begin), bool)
    for a, b in intervals:
        keep[a:b] = False
    out = np.append(raw, np.uint8(32))
    out[end] = 32
    mark = np.zeros(len(raw) + 2, np.int8)
    mark[begin[keep]] += 1
    mark[end[keep] + 1] -= 1
    return out[np.cumsum(mark[:-1], dtype=np.int8).astype(bool)].tobytes()[:-1]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _remove(width: int):
    """Cut the repeats out of a block of documents."""

    def run(docs: pa.Table, told: pa.Table) -> pa.Table:
        late_by = _unpack(told.column("holders").to_pylist(), np.int64)
        late = _unpack(told.column("hashes").to_pylist(), np.uint64)
        order = np.argsort(late_by, kind="stable")
        late_by, late = late_by[order], late[order]
        n_words, spans, texts = [], [], []
        for batch in pieces(docs.to_batches()):
            ids = batch.column("doc_id").to_numpy()
            low, high = (np.searchsorted(late_by, ids, side) for side in ("left", "right"))
            data, offsets = text_bytes(batch.column("text"))
            words, first = hash_words(data, offsets)
            for i in range(len(ids)):
                own = window_hashes(words[first[i] : first[i + 1]], width)
                again = np.isin(own, late[low[i] : high[i]])
                new = np.zeros(len(own), bool)
                new[np.unique(own, return_index=True)[1]] = True
                found = covered(np.flatnonzero(again | ~new), width)
                spans.append([{"start": int(a), "end": int(b)} for a, b in found])
                texts.append(without(data[offsets[i] : offsets[i + 1]], found).decode())
            n_words += np.diff(first).tolist()
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_words": pa.array(n_words, pa.int64()),
                "removed": pa.array(spans, _SPANS),
                "kept_text": pa.array(texts, pa.string()),
            }
        )

    return run


def _prime_from(n: int) -> int:
    """The first prime from ``n`` on; ids in regular steps spread evenly over so many blocks."""
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word under a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document.
    Windows are judged on the texts as given, not on what is left of them.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``removed`` (maximal intervals of word positions,
    end exclusive) and ``kept_text`` (the other words, joined by single spaces).  A null text
    has no words.  A row without a ``doc_id`` counts as the earliest document.  Rows that
    share an id count as one document whose own repeats are judged row by row.
    """
    nothing_before = F.lit(-(2**63))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = _prime_from(1 + size // PART_BYTES)
    known = texts.withColumn("doc_id", F.coalesce("doc_id", nothing_before))
    told = known.mapInArrow(_deal(width, parts), _FOUND).groupBy("slice").applyInArrow(_tell(parts), _TOLD)
    return (
        known.withColumn("block", F.pmod("doc_id", F.lit(parts)).cast("int"))
        .groupBy("block")
        .cogroup(told.groupBy("block"))
        .applyInArrow(
            _remove(width),
            "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string",
        )
        .withColumn("doc_id", F.when(F.col("doc_id") != nothing_before, F.col("doc_id")))
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        removed.alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )

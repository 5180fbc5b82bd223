"""Phrases whose words occur together far more often than apart, per language.

Two passes over the texts find every frequent phrase and its exact count:

1. **Sieve.**  Phrases are dealt by hash to ranges, so many that each holds a bounded number
   of occurrences.  Every task sums up its phrases per range, and the summaries of a range are
   merged as Misra-Gries counters.  Their capacity is a multiple of the range's occurrences
   divided by the threshold, so no phrase that reaches the threshold can be lost.  What is
   left is one bit per surviving hash, in a map of bounded size.
2. **Count.**  Only phrases whose bit is set are sent on, as text, and Spark counts them.  A
   phrase that passed the sieve by chance fails the threshold here.

Every part of a frequent phrase is at least as frequent, so the same counts hold all that
scores need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.tables import pieces, read
from cambio.llm.words import SEPARATORS, hash_words, text_bytes, window_hashes, word_ranges
from cambio.session import stage

LONGEST, AT_LEAST, COVERED_PERCENT, TOP = 4, 30, 80, 2000

#: Bytes of text per range of hashes; a range then holds a few million phrase occurrences.
RANGE_BYTES = 4 << 20
#: Counters of a range, as a multiple of its occurrences divided by the threshold.
SPARE = 4
#: The sieve has this many bits per range, and at most 2**MAX_BITS (32 MB) in all.
RANGE_BITS, MAX_BITS = 17, 28
#: Phrase hashes that a task holds before it sums them up.
HELD = 4_000_000
#: Bytes of text that a task works on at a time; its arrays take some thirty times as much.
TEXT_BYTES = 1 << 20

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[_BREAKS] = ord(" ")


class Phrases:
    """The words of a text column, cut at punctuation and line ends, and their phrases."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.data = _FOLD[data]
        self.words, self.first = hash_words(self.data, offsets)
        self.begins, self.ends = word_ranges(self.data, offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        broken = np.cumsum(_BREAKS[data], dtype=np.int32)[self.begins]
        new = (np.diff(broken) != 0) | (np.diff(self.owner) != 0)
        self.run = np.concatenate([np.zeros(min(1, len(broken)), np.int64), np.cumsum(new)])

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``n`` words and the index of each one's first word."""
        hashes = window_hashes(self.words, n)
        at = np.flatnonzero(self.run[: len(hashes)] == self.run[n - 1 :][: len(hashes)])
        return hashes[at], at

    def texts_of(self, at: np.ndarray, n: np.ndarray) -> pa.Array:
        """Phrases of ``n`` words from word ``at`` on, joined by single spaces."""
        inside = ~SEPARATORS[self.data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]  # one separator after each word
        place = np.cumsum(kept, dtype=np.int64) - 1
        start, last = place[self.begins[at]], place[self.ends[at + n - 1] - 1] + 1
        sizes = last - start
        ends = np.cumsum(sizes)
        chars = self.data[kept][np.repeat(start - (ends - sizes), sizes) + np.arange(sizes.sum())]
        chars[SEPARATORS[chars]] = ord(" ")
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(chars)).cast(pa.string())


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first, second, third and fourth bytes apart, to compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


_SUMMARY = pa.schema([("range", pa.int64()), ("mass", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def summaries(range_bits: int, longest: int):
    """A task's phrase counts as one row per range of hashes.

    The first ``range_bits`` bits of a hash name its range, the next 32 are its key there.
    """

    def summary(keys: np.ndarray) -> pa.RecordBatch:
        keys >>= np.uint64(32 - range_bits)
        keys.sort()  # in place, and range by range from here: this is a worker's largest array
        rows, lo = [], 0
        while lo < len(keys):
            number = int(keys[lo]) >> 32
            hi = int(np.searchsorted(keys, np.uint64((number + 1) << 32)))
            own = (keys[lo:hi] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            own, counts = np.unique(own, return_counts=True)
            rows.append((number, hi - lo, pack(np.diff(own, prepend=0)), pack(counts)))
            lo = hi
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUMMARY)], schema=_SUMMARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.empty(HELD, dtype=np.uint64), 0
        for batch in pieces(batches, most=TEXT_BYTES):
            found = Phrases(batch.column("text"))
            for length in range(1, longest + 1):
                hashes = found.of_length(length)[0]
                for at in range(0, len(hashes), HELD):
                    part = hashes[at : at + HELD]
                    if n + len(part) > HELD:
                        yield summary(held[:n])
                        n = 0
                    held[n : n + len(part)] = part
                    n += len(part)
        if n:
            yield summary(held[:n])

    return run


class Counters:
    """Misra-Gries counters that are merged from summaries.

    Whenever there are more than ``capacity``, all are lowered by the largest count that
    doesn't fit, and those at zero go.  Each time that takes as much from over ``capacity``
    counters, so the sum of all cuts, ``lost``, stays below occurrences / capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        both = np.concatenate([self.counts, counts])
        self.counts = np.bincount(place, both, len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += cut
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def reaching(self, at_least: int) -> np.ndarray:
        """Keys whose count may have been ``at_least`` or more."""
        return self.keys[self.counts + self.lost >= at_least]


def survivors(slice_bits: int, at_least: int):
    """Merge a range's summaries and mark the hashes that may be frequent, one bit each."""

    def run(table: pa.Table) -> pa.Table:
        mass = pc.sum(table.column("mass")).as_py()
        counters = Counters(SPARE * mass // at_least + 1)
        keys, counts, n = [], [], 0
        for i in range(len(table)):
            keys.append(np.cumsum(unpack(table.column("keys")[i].as_py()), dtype=np.int64))
            counts.append(unpack(table.column("counts")[i].as_py()).astype(np.int64))
            n += len(keys[-1])
            if n > counters.capacity or i == len(table) - 1:
                counters.add(np.concatenate(keys), np.concatenate(counts))
                keys, counts, n = [], [], 0
        marks = np.zeros(1 << slice_bits, dtype=bool)
        marks[counters.reaching(at_least) >> (32 - slice_bits)] = True
        return pa.table({"range": table.column("range")[:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    return run


def sieve(docs: DataFrame, longest: int, at_least: int) -> tuple[np.ndarray, int]:
    """A map of bits, set for every hash of a phrase that may be frequent, and its size in bits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(MAX_BITS - 3, max(3, (size // RANGE_BYTES).bit_length()))
    slice_bits = min(RANGE_BITS, MAX_BITS - range_bits)
    marks = (
        docs.select("text")
        .mapInArrow(summaries(range_bits, longest), "range long, mass long, keys binary, counts binary")
        .groupBy("range")
        .applyInArrow(survivors(slice_bits, at_least), "range long, marks binary")
    )
    bits = np.zeros((1 << range_bits, 1 << (slice_bits - 3)), dtype=np.uint8)
    for row in marks.toLocalIterator():
        bits[row["range"]] = np.frombuffer(row["marks"], np.uint8)
    return bits.ravel(), range_bits + slice_bits


_COUNTED = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("found", pa.int64())])


def count_marked(sieved, bits: int, longest: int):
    """Counts of the phrases whose bit is set, and under an empty phrase those of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sieved.value
        for batch in pieces(batches, most=TEXT_BYTES):
            found = Phrases(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[found.owner]
            hashes, at, size = [], [], []
            for n in range(1, longest + 1):
                h, first = found.of_length(n)
                place = h >> np.uint64(64 - bits)
                marked = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                hashes.append(h[marked])
                at.append(first[marked])
                size.append(np.full(len(at[-1]), n, np.int64))
            at, size = np.concatenate(at), np.concatenate(size)
            own = np.concatenate(hashes) + code[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, one, counts = np.unique(own, return_index=True, return_counts=True)
            lang = pa.DictionaryArray.from_arrays(pa.array(code[at[one]], pa.int32()), langs.dictionary)
            yield pa.RecordBatch.from_arrays(
                [lang.cast(pa.string()), pa.array(size[one], pa.int32()), found.texts_of(at[one], size[one]), pa.array(counts, pa.int64())],
                schema=_COUNTED,
            )
            total = np.bincount(code, minlength=len(langs.dictionary))
            empty = pa.array([""] * len(total), pa.string())
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.cast(pa.string()), pa.array([0] * len(total), pa.int32()), empty, pa.array(total, pa.int64())],
                schema=_COUNTED,
            )

    return run


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, at_least: int = AT_LEAST) -> DataFrame:
    """``lang, size, phrase, found`` for every phrase of 1 to ``longest`` words found ``at_least`` times.

    The row with an empty phrase and size 0 counts all words of a language.
    """
    texts = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
    )
    marks, bits = sieve(texts, longest, at_least)
    sieved = docs.sparkSession.sparkContext.broadcast(marks)
    return (
        texts.mapInArrow(count_marked(sieved, bits, longest), "lang string, size int, phrase string, found long")
        .groupBy("lang", "size", "phrase")
        .agg(F.sum("found").alias("found"))
        .where((F.col("found") >= at_least) | (F.col("size") == 0))
    )


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(
    docs: DataFrame, longest: int = LONGEST, at_least: int = AT_LEAST, covered: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language ``und``.
    A phrase found ``a`` times, cut in two parts that are found ``l`` and ``r`` times, scores
    ``2000000 * a / (l + r)``, rounded down; its lowest-scoring cut counts.  A phrase is left
    out if a longer frequent one holds ``covered`` percent of its occurrences.  Ties go to the
    more frequent phrase, then to the one that sorts first.  ``n`` counts the language's words.
    Repeated documents count as often as they come; without documents there are no rows.
    """
    counts = stage(frequent_phrases(docs, longest, at_least), "phrase_counts")
    known = counts.where("size > 0").select("lang", "phrase", "found")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " ", -1))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    score = F.expr("2000000 * CAST(found AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        phrases.select("lang", "phrase", "found", "size", "words", cut)
        .select(
            "lang", "phrase", "found", "cut",
            _part(F.lit(1), F.col("cut")).alias("left"),
            _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"),
        )
        .join(known.select("lang", F.col("phrase").alias("left"), F.col("found").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("found").alias("r")), ["lang", "right"])
        .groupBy("lang", "phrase", F.col("found").alias("a"))
        .agg(F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("best"))
    )
    spans = F.expr(
        "flatten(transform(sequence(2, size - 1), n -> "
        "transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    inside = (
        phrases.where("size > 2")
        .select("lang", F.explode(spans).alias("phrase"), "found")
        .groupBy("lang", "phrase")
        .agg(F.max("found").alias("longer"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(counts.where("size = 0").select("lang", F.col("found").alias("n")), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language among all documents."""
    return collocations(read(spark, data_dir, "documents"))

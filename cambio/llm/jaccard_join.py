"""Near-duplicate texts by the Jaccard similarity of their word n-grams, without missing any.

A text's set of n-grams is XOR-hashed into bit sketches: every n-gram flips one bit.  Two
sketches differ in at most as many bits as the sets differ in n-grams.  Similar sets differ
in few n-grams for their size, which gives an exact join in these steps:

1. Sizes fall into wide bands, and similar sets lie in the same or in neighbouring bands.
   For a band, a sketch has more pieces than similar sets can differ in n-grams, so similar
   sets agree on several whole pieces.  Each set leaves out its lightest pieces, as many as
   its own size allows without losing the heaviest piece it has in common with a similar
   set.  These are also the pieces that many sets share by chance.  Spark joins on the rest.
2. Where many sets share a piece, each is first compared with the most central of them,
   by short sketches and, if these leave a link possible, by the sets.
   Links found so far merge sets into components.
3. Within pieces that different components still share, workers compare short sketches of
   all members, in blocks.  Pairs whose sketches leave a link possible are compared.

Comparisons intersect the sets themselves.  Texts with equal sets are one member
throughout, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.components import components
from cambio.llm.tables import pieces, read
from cambio.llm.words import hash_words, mix, text_bytes, window_hashes
from cambio.session import stage

#: Sets in one block of a piece's members; blocks are compared pairwise.
BLOCK = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's different ``width``-grams of words, with A-Z lower-cased.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words, first = hash_words(*text_bytes(texts), lower=True)
    own = (words[a:b] for a, b in zip(first, first[1:]))
    return [np.unique(window_hashes(w, min(width, len(w)))) if len(w) else w for w in own]


class Bands:
    """Bands of set sizes for a least similarity of ``percent`` hundredths."""

    def __init__(self, percent: int):
        self.percent, self.ends = percent, [0]

    def most_apart(self, sizes):
        """Largest symmetric difference of two similar sets whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def of(self, size: int) -> int:
        while self.ends[-1] < size:
            after = self.ends[-1] + 1
            self.ends.append(max(2 * after, self.largest_partner(after)))
        return int(np.searchsorted(self.ends, size))

    def joined(self, size: int) -> int:
        """How many pieces a set of this size is joined on: one more than it can disagree on.

        Of the pieces it agrees on with a similar set, the heaviest is then always among
        them, as it is for the other set.
        """
        return self.most_apart(size + self.largest_partner(size)) + 1

    def pieces(self, band: int) -> int:
        """How many pieces a sketch of the band has: more than any of its sets is joined on."""
        while len(self.ends) <= band:
            self.of(self.ends[-1] + 1)
        most = self.joined(self.ends[band])
        return most + most // 4 + 1


def piece_keys(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """Join keys: the heavy pieces of the set's sketch for its band.

    A set with possible partners in the next larger band has keys for that band as well.
    These sketches have a bit for every possible n-gram, so a piece is not stored but known
    by the XOR of the hashes of its odd bits: equal pieces have equal keys.  The lowest bit
    of a key tells whether the sketch is that of the set's own band.
    """
    size, keys = len(shingles), []
    own, joined = bands.of(size), bands.joined(size)
    if joined == 1:  # only equal sets are similar
        return np.zeros(0, np.uint64)
    for band in (own, own + 1) if bands.largest_partner(size) > bands.ends[own] else (own,):
        n = bands.pieces(band)
        piece = ((shingles >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        sketch = np.zeros(n, np.uint64)
        sketch[piece[starts]] = np.bitwise_xor.reduceat(shingles, starts)
        heavy = np.argsort(np.bincount(piece, minlength=n), kind="stable")[n - joined :]
        place = np.uint64(band << 32) + heavy.astype(np.uint64)
        key = mix(sketch[heavy] ^ mix(place))
        keys.append(key | np.uint64(1) if band == own else key & ~np.uint64(1))
    return np.concatenate(keys)


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of two to four bits per n-gram; its length in bits is a power of two."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that fewer bits would have given."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each set, whatever texts it comes from."""
    sums = np.array([np.sum(mix(s)) + np.uint64(len(s)) for s in sets], np.uint64)
    return mix(sums).astype(np.int64)


def _describe(width: int):
    """The size, the id and a short sketch of every text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_ids(sets)),
                    pa.array([short_sketch(s).tobytes() for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return run


def _keys(width: int, percent: int):
    """The join keys of every set, once for equal sets that come together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), width)
            different = {i: s for i, s in zip(set_ids(sets).tolist(), sets) if len(s)}
            keys = [piece_keys(s, bands).astype(np.int64) for s in different.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(different, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["set_id", "keys"]
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), width)
            found = pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )
            # Another row may have the id of the chosen one, but not its text.
            yield found.filter(pa.array(set_ids(sets) == batch.column("set_id").to_numpy()))

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _close(percent: int):
    """Pairs whose sketches leave a link possible."""
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            apart = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                least = min(len(x), len(y))
                apart.append(int(np.bitwise_count(fold(x, least) ^ fold(y, least)).sum()))
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) <= bands.most_apart(both)))

    return run


def _possible(percent: int):
    """Pairs of different components whose sketches allow a link, per run of equal ``run`` values."""
    bands = Bands(percent)

    def pairs(t: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, label, n, side = (t.column(c).to_numpy() for c in ("set_id", "label", "n", "side"))
        sketches = [np.frombuffer(s, np.uint64) for s in t.column("sketch").to_pylist()]
        least = min(map(len, sketches))
        bits = np.stack([fold(s, least) for s in sketches])
        other = np.flatnonzero(side == 2) if side.max() == 2 else None  # two blocks, or one with itself
        for i in range(len(ids)):
            if other is None:
                rest = np.arange(i + 1, len(ids))
            elif side[i] == 1:
                rest = other
            else:
                continue
            rest = rest[label[rest] != label[i]]
            rest = rest[100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i])]
            if len(rest):
                apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
                hit = rest[apart <= bands.most_apart(n[rest] + n[i])]
                yield np.minimum(ids[hit], ids[i]), np.maximum(ids[hit], ids[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def close(t: pa.Table) -> Iterator[pa.RecordBatch]:
            found = list(pairs(t))
            if found:
                a, b = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            t = pa.Table.from_batches([batch])
            held = t if held is None else pa.concat_tables([held, t])
            run_of = held.column("run").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(run_of)) + 1)]
            for a, b in zip(cuts, cuts[1:]):
                yield from close(held.slice(a, b - a))
            held = held.slice(cuts[-1])  # it may go on in the next batch
        if held is not None and len(held):
            yield from close(held)

    return run


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of ``percent`` hundredths or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (different ``width``-grams of
    words) and ``component_id``, the smallest ``doc_id`` that links reach.  A text without
    words, or null, is linked with nothing.  Repeated rows are equal texts, hence linked.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(
        texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id long, sketch binary"),
        "shingle_sets",
    )
    by_piece = Window.partitionBy("key")
    shared = stage(
        texts.select("text")
        .mapInArrow(_keys(width, percent), "set_id long, keys array<long>")
        .select(F.explode("keys").alias("key"), "set_id")
        .select(F.shiftright("key", 1).alias("key"), "set_id", F.col("key").bitwiseAND(1).alias("own"))
        .withColumns({"least": F.min("set_id").over(by_piece), "most": F.max("set_id").over(by_piece)})
        .withColumn("in_band", F.max("own").over(by_piece))
        .where("least <> most AND in_band = 1")  # sets of the band below meet in their own pieces
        .select("key", "set_id")
        .distinct(),
        "shared_pieces",
    )
    sketches = stage(
        described.join(shared.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("chosen"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
        "sketches",
    )

    # Each member against the most central one of its piece.
    sizes = shared.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    central = shared.join(sizes, "key").groupBy("set_id").agg(F.sum("members").alias("weight"))
    leaders = (
        shared.join(central, "set_id")
        .groupBy("key")
        .agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("leader"))
    )
    a, b = F.least("leader", "set_id").alias("a"), F.greatest("leader", "set_id").alias("b")
    tried = stage(shared.join(leaders, "key").where("leader <> set_id").select(a, b).distinct(), "tried_pairs")
    close = stage(_closest(tried, sketches, percent), "close_pairs")
    links = stage(_linked(close, _sets_of(texts, sketches, close, width), percent), "central_links")
    labels = components(links)

    rest = stage(_open_pairs(shared, sketches, labels, percent).join(tried, ["a", "b"], "left_anti"), "open_pairs")
    if not rest.isEmpty():
        more = _linked(rest, _sets_of(texts, sketches, rest, width), percent)
        labels = components(links.union(more))

    label = F.coalesce("label", "set_id")
    member = described.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id")
    member = member.join(labels, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", label.alias("label"))
    smallest = member.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return member.join(smallest, "label").select("doc_id", "n_shingles", "component_id").union(alone)


def _sets_of(texts: DataFrame, sketches: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``set_id, shingles`` of the sets in ``pairs``, from one text each."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    chosen = stage(sketches.select("set_id", "chosen").join(needed, "set_id", "left_semi"), "chosen_texts")
    found = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")))
    return stage(
        found.select("set_id", "text").mapInArrow(_sets(width), "set_id long, shingles binary"),
        "candidate_sets",
    )


def _closest(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sketches leave a link possible; far fewer bytes than the sets."""
    of = lambda end: sketches.select(
        F.col("set_id").alias(end), F.col("sketch").alias(f"of_{end}"), F.col("n").alias(f"n_{end}")
    )
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(_close(percent), "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar."""
    of = lambda end: sets.select(F.col("set_id").alias(end), F.col("shingles").alias(f"of_{end}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "of_a", "of_b").mapInArrow(
        _similar(percent), "a long, b long"
    )


def _open_pairs(shared: DataFrame, sketches: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a piece and may be similar by their sketches."""
    label = F.coalesce("label", "set_id").alias("label")
    members = shared.join(labels, F.col("set_id") == F.col("node"), "left").select("key", "set_id", label)
    mixed = (
        members.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("label").alias("least"),
            F.max("label").alias("most"),
            F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"),
        )
        .where("least <> most AND members > 2")  # two members have been compared
        .groupBy("who", "members")  # pieces with the same members are looked at once
        .agg(F.min("key").alias("key"))
    )
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    pair = lambda i: F.struct(
        F.least(own, i).alias("low"),
        F.greatest(own, i).alias("high"),
        F.when(i == own, 0).when(own < i, 1).otherwise(2).alias("side"),
    )
    return (
        members.join(mixed, "key")
        .select("key", "set_id", "label", F.inline(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), pair)))
        .join(sketches.select("set_id", "n", "sketch"), "set_id")
        .withColumn("run", F.xxhash64("key", "low", "high"))
        .repartition("run")
        .sortWithinPartitions("run", "set_id")
        .select("run", "set_id", "label", "n", "side", "sketch")
        .mapInArrow(_possible(percent), "a long, b long")
        .distinct()
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read(spark, data_dir, "documents"), width=3, percent=90)

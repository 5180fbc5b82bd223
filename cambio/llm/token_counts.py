"""Token counts by a public tokenizer, with bounded memory for texts of any length.

A long text is encoded in overlapping chunks.  Two neighbouring chunks are spliced where
both give the same tokens at the same characters for a stretch that holds white space:
cuts elsewhere in either chunk can't reach across it.  Where no such stretch is found, the
overlap is doubled, until the neighbours have become one chunk.

Some tokenizers drop white space before they form tokens.  For these, which a few probes
identify, the tokens of a shorter text are those of its words one by one, and a worker
encodes each different word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import pieces, read
from cambio.llm.words import hash_words, text_bytes, word_ranges

#: Characters from which a text is encoded in chunks, and the length of those chunks.
CHUNK_CHARS = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 256
#: Equal tokens in a row, on either side of a splice.
STABLE_TOKENS = 4
#: Words whose token counts a worker remembers.
KNOWN_WORDS = 4_000_000


def splice(left: list[tuple], right: list[tuple], text: str, stable: int = STABLE_TOKENS) -> int | None:
    """A character where the tokens of two overlapping chunks can be joined, if there is one.

    Tokens are ``(start, end, id)`` in characters of the text.  The character starts a token
    of both chunks, follows white space, and has ``stable`` equal tokens on either side.
    """
    place = {token: i for i, token in enumerate(left)}
    run = 0
    for j, token in enumerate(right):
        i = place.get(token)
        run = run + 1 if i is not None and (run == 0 or left[i - 1] == right[j - 1]) else int(i is not None)
        if run >= 2 * stable:
            start = right[j - stable + 1][0]
            if start and text[start - 1].isspace() and right[j - stable][1] < start:
                return start
    return None


def count_in_chunks(
    text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """The number of tokens of a whole text, encoded in overlapping chunks."""

    def encode(a: int, b: int) -> list[tuple]:
        e = tokenizer.encode(text[a:b], add_special_tokens=False)
        return [(a + s, a + t, i) for (s, t), i in zip(e.offsets, e.ids)]

    total, begin, end = 0, 0, min(chunk, len(text))
    tokens = encode(begin, end)
    while end < len(text):
        shared, joined = overlap, None
        while joined is None and end - shared > begin:
            following = encode(end - shared, min(end - shared + chunk + shared, len(text)))
            joined = splice([t for t in tokens if t[0] >= end - shared], following, text)
            shared *= 2
        if joined is None:  # nowhere to join: encode both as one chunk
            end = min(end + (end - begin), len(text))
            tokens = encode(begin, end)
            continue
        total += sum(t[0] < joined for t in tokens)
        tokens = [t for t in following if t[0] >= joined]
        begin, end = joined, min(end + chunk, len(text))
    return total + len(tokens)


def drops_white_space(tokenizer) -> bool:
    """Whether white space only separates words for this tokenizer and never enters a token."""
    ids = lambda s: tokenizer.encode(s, add_special_tokens=False).ids
    words = ["It", "'s", "a", "12", "é", "...", "test", "<|", "ing"]
    return all(ids(gap.join(words)) == sum(map(ids, words), []) for gap in (" ", "\n", " \t ")) and not ids(" \n")


class _Counter:
    """Counts tokens in one worker; remembers the words it has met."""

    made: dict[str, _Counter] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = drops_white_space(self.tokenizer)
        self.words, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    @classmethod
    def of(cls, definition: str) -> _Counter:
        if definition not in cls.made:
            cls.made[definition] = cls(definition)
        return cls.made[definition]

    def _encoded(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([len(e) for e in found], dtype=np.int64)

    def short(self, texts: pa.Array) -> np.ndarray:
        """Token counts of texts that are encoded whole."""
        if not self.by_word:
            return self._encoded([t or "" for t in texts.to_pylist()])
        data, offsets = text_bytes(texts)
        hashes, first = hash_words(data, offsets)
        if not len(hashes):
            return np.zeros(len(texts), np.int64)
        different, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(different, self.words, assume_unique=True)
        begins, ends = (r[at[new]] for r in word_ranges(data, offsets))
        raw = data.tobytes()
        counts = self._encoded([raw[a:b].decode() for a, b in zip(begins, ends)])
        if len(self.words) + len(counts) > KNOWN_WORDS:
            lengths = np.zeros(len(different), np.int64)
            old = ~new
            lengths[old] = self.lengths[np.searchsorted(self.words, different[old])]
            lengths[new] = counts
            self.words, self.lengths = different, lengths
        else:
            where = np.searchsorted(self.words, different[new])
            self.words = np.insert(self.words, where, different[new])
            self.lengths = np.insert(self.lengths, where, counts)
        each = self.lengths[np.searchsorted(self.words, different)][word]
        sums = np.concatenate([[0], np.cumsum(each)])
        return sums[first[1:]] - sums[first[:-1]]


def _count(definition: str, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        counter = _Counter.of(definition)
        for batch in pieces(batches):
            texts = pc.fill_null(batch.column("text"), "")
            n_tokens = np.zeros(len(texts), np.int64)
            long = pc.greater(pc.utf8_length(texts), chunk).to_numpy(zero_copy_only=False)
            n_tokens[~long] = counter.short(texts.filter(pa.array(~long)))
            for i in np.flatnonzero(long):
                n_tokens[i] = count_in_chunks(texts[int(i)].as_py(), counter.tokenizer, chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens)],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, definition: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``definition`` is the JSON text of a tokenizer.  Counts leave out begin and end tokens;
    special strings inside a text are handled as the tokenizer's default.  A null text is
    empty and has no tokens.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _count(definition, chunk_chars), "doc_id long, n_bytes long, n_tokens long"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of ``limit`` tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)) as f:
        definition = f.read()
    return count_tokens(read(spark, data_dir, "documents"), definition).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )

"""Quality filtering by fixed limits and a decision list learned from labelled documents.

Workers measure each text once.  The learner then covers the rejected examples one rule at
a time: it grows a conjunction of thresholds on half of the labelled rows, adding the
condition with the largest information gain, and prunes it on the other half.  Rules are
few, readable and ordered, and run as a Spark conditional expression over the measures.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.llm.substring_dedup import covered
from cambio.llm.tables import pieces, read
from cambio.llm.words import SEPARATORS, hash_words, text_bytes, window_hashes
from cambio.session import stage

#: Characters that prose seldom holds.
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repeats are counted.
REPEAT_WIDTH = 8
#: Labelled rows that rules are learned from, at most.
LABELLED_ROWS = 20_000
#: Share of a rule's examples that must be rejected ones.
PRECISION = 0.99

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_stutters"]
_WHITE = " \t\n\r\x0b\x0c"

#: What rules may test: shares of words or letters, so that length alone rejects nothing.
FEATURES: dict[str, str] = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_upper / greatest(n_upper + n_lower, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated_lines(text: str) -> int:
    seen, again = set(), 0
    for line in text.split("\n"):
        if line.strip(_WHITE):
            again += line in seen
            seen.add(line)
    return again


def _repeated_words(words: np.ndarray) -> int:
    """Words under windows that are found twice or more in their text."""
    windows = window_hashes(words, REPEAT_WIDTH)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    spans = covered(np.flatnonzero(times[which] > 1), REPEAT_WIDTH) if len(windows) else []
    return int(sum(b - a for a, b in spans))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    for batch in pieces(batches):
        data, offsets = text_bytes(batch.column("text"))
        words, first = hash_words(data, offsets)
        counts = [
            np.diff(first),
            _per_text(((data & 0xC0) != 0x80) & ~SEPARATORS[data], offsets),
            _per_text(symbol[data], offsets),
            np.array([_repeated_lines(t or "") for t in batch.column("text").to_pylist()], np.int64),
            np.array([_repeated_words(words[a:b]) for a, b in zip(first, first[1:])], np.int64),
            _per_text((data >= 65) & (data <= 90), offsets),
            _per_text((data >= 97) & (data <= 122), offsets),
            np.array([np.sum(words[a + 1 : b] == words[a : b - 1]) for a, b in zip(first, np.maximum(first[1:], first[:-1] + 1))], np.int64),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts), *batch.columns[2:]], ["doc_id", *_COUNTS, *batch.schema.names[2:]]
        )


def measure(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id`` and the counts that rules are made of, for every row; null texts have no words.

    With ``whole``, the document itself follows with all its columns, in one column ``doc``.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *([F.struct("*").alias("doc")] if whole else [])
    )
    counts = [T.StructField(c, T.LongType()) for c in _COUNTS]
    return texts.mapInArrow(_measure, T.StructType([texts.schema[0], *counts, *texts.schema[2:]]))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.feature] >= self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Sequence[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for c in rule:
        out &= c.holds(x)
    return out


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest gain: rejected rows covered times the rise in information."""
    base = np.log2(max(bad.sum(), 0.5) / len(bad))
    best: tuple[float, Condition | None] = (1e-9, None)
    for feature, values in x.items():
        order = np.argsort(values, kind="stable")
        v, b = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])  # the threshold lies between two values
        if not len(cut):
            continue
        for above in (False, True):
            p = b[-1] - b[cut] if above else b[cut]
            n = len(v) - cut - 1 if above else cut + 1
            gain = p * (np.log2(np.maximum(p, 0.5) / n) - base)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), Condition(feature, above, float((v[cut[k]] + v[cut[k] + 1]) / 2)))
    return best


def learn(
    x: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION, longest: int = 3
) -> list[Rule]:
    """Ordered rules that reject bad rows; each must be right on rows it wasn't grown on."""
    turn = np.arange(len(bad)) % 3 == 2  # every third row prunes and tests
    grow, test = ({k: v[m] for k, v in x.items()} for m in (~turn, turn))
    bad_grow, bad_test, rules = bad[~turn], bad[turn], []

    def worth(rule: Sequence[Condition]) -> tuple[float, int]:
        hit = _covers(rule, test, len(bad_test))
        good, wrong = int(bad_test[hit].sum()), int((~bad_test[hit]).sum())
        return (good + 1) / (good + wrong + 1) if good else 0.0, good

    while bad_grow.any():
        rule: list[Condition] = []
        inside = np.ones(len(bad_grow), bool)
        while len(rule) < longest and not bad_grow[inside].all():
            _, c = _best_condition({k: v[inside] for k, v in grow.items()}, bad_grow[inside])
            if c is None:
                break
            rule.append(c)
            inside = _covers(rule, grow, len(bad_grow))
        while len(rule) > 1 and worth(rule[:-1])[0] >= worth(rule)[0]:
            rule.pop()
        share, support = worth(rule)
        hit = _covers(rule, grow, len(bad_grow))
        if not rule or share < precision or support < 3 or bad_grow[hit].mean() < precision:
            break
        rules.append(tuple(rule))
        grow, bad_grow = {k: v[~hit] for k, v in grow.items()}, bad_grow[~hit]
        hit = _covers(rule, test, len(bad_test))
        test, bad_test = {k: v[~hit] for k, v in test.items()}, bad_test[~hit]
    return rules


def fails_limits() -> Column:
    """Fewer than 20 words, or over 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def examples(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labels to learn from, chosen by a hash of their ids."""
    return (
        labels.select("doc_id", "quality")
        .where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )


def learn_from(measures: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their ids.

    Rows that the fixed limits reject teach nothing and are left out.
    """
    got = (
        measures.where(~fails_limits())
        .join(examples(labels, rows), "doc_id")
        .select("doc_id", "quality", *[F.expr(e).alias(k) for k, e in FEATURES.items()])
        .toPandas()
        .sort_values(["doc_id", "quality", *FEATURES], ignore_index=True)
    )
    return learn({k: got[k].to_numpy(float) for k in FEATURES}, got["quality"].to_numpy() == 0)


def verdict(rules: Sequence[Rule]) -> Column:
    """The decision list as a conditional expression: false where a rule fires, else true."""
    out = None
    for rule in rules:
        test = rule[0].column()
        for c in rule[1:]:
            test = test & c.column()
        out = F.when(test, F.lit(False)) if out is None else out.when(test, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def judge(docs: DataFrame, labels: DataFrame, whole: bool = False) -> DataFrame:
    """Measure every row and say whether it is kept.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 20 words, or over 30% of
    them in repeated windows) and ``kept``, which is false where ``base_failed`` is true or a
    learned rule fires.  Without usable labels only the fixed limits reject.  Rows that share
    an id are judged each by its own text.

    With ``whole``, every row also brings its document, in a column ``doc``.  Texts are then
    neither stored nor shuffled: the labelled ones are measured first, to learn the rules, and
    all are judged where they are read.
    """
    failed = fails_limits()
    if whole:
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        labelled = texts.join(F.broadcast(examples(labels).select("doc_id")), "doc_id", "left_semi")
        rules = learn_from(measure(labelled), labels)
        measures = measure(docs, whole=True)
    else:
        measures = stage(measure(docs), "quality_measures")
        rules = learn_from(measures, labels)
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it is fit for training."""
    return judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")).select(
        "doc_id", *_COUNTS[:5], "base_failed", "kept"
    )

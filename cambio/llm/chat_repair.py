"""Repair the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, after which user and assistant take turns,
beginning with the user and ending with the assistant.  Blank and repeated turns have to go;
others may be kept, given another role, or deleted, and empty turns may be inserted.

The cheapest edits follow from a table of costs: for every turn and every speaker before it,
the least that the rest of the conversation costs.  Only its rows at checkpoints are stored,
about the square root of a long conversation's turns apart.  Every stretch between two
checkpoints is a bounded group of its own:

1. a stretch gives the costs from each speaker before it to each one at its end;
2. from the last stretch back, these give the costs at every checkpoint;
3. each stretch works out its inner costs again, walks forward from every speaker that may
   precede it, and so tells where it would end;
4. the stretches' ends, chained from the first, fix the edits, and each stretch makes its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.session import ship_code, stage

#: Speakers before a turn: nobody, the system, a user, an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, by initial, and the one whom an inserted or relabelled turn gets.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
TURN_TO = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40
#: Costs of ending after each speaker: a user still needs an answer.
ENDING = [0, 2 * INSERT, INSERT, 0]

#: Turns between checkpoints, at least; longer conversations have them further apart.
STRETCH = 1024

BLANK = r"^[\x20\x09-\x0D]*\z"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

#: A conversation's key is a structure, in which a missing id equals a missing id.
CHAT = "chat struct<id: long>"


def options(initial: str, fault: str, after: list[int], before: int) -> list[tuple[str, int, int]]:
    """Ways to go on at a turn: edit, cost up to the end, speaker after it.

    ``after`` has the costs behind the turn.  In ASCII order of edits, without insertion.
    """
    out = [("D", DELETE + after[before], before)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if initial in NEXT[before]:
            speaker = NEXT[before][initial]
            out.append(("K", extra + after[speaker], speaker))
        speaker = TURN_TO[before]
        out.append(("R", RELABEL + extra + after[speaker], speaker))
    return out


def costs_before(initial: str, fault: str, after: list[int]) -> list[int]:
    """Least costs from before a turn to the end, by the speaker before it."""
    own = [min(cost for _, cost, _ in options(initial, fault, after, s)) for s in range(4)]
    # At most two insertions make sense before a turn: they lead back to the same speaker.
    for _ in range(2):
        own = [min(own[s], INSERT + own[TURN_TO[s]]) for s in range(4)]
    return own


def costs_through(turns: list[tuple[str, str]], after: list[int]) -> list[list[int]]:
    """Costs before every turn of a stretch, and behind its last one."""
    table = [after]
    for initial, fault in reversed(turns):
        table.append(costs_before(initial, fault, table[-1]))
    return table[::-1]


def walk(turns: list[tuple[str, str]], table: list[list[int]], before: int, last: bool) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits of a stretch, and the speaker at its end."""
    edits = []
    for (initial, fault), here, after in zip(turns, table, table[1:]):
        while True:
            ways = {edit: (cost, speaker) for edit, cost, speaker in options(initial, fault, after, before)}
            ways["I"] = (INSERT + here[TURN_TO[before]], TURN_TO[before])
            edit = min(e for e, (cost, _) in ways.items() if cost == here[before])
            edits.append(edit)
            before = ways[edit][1]
            if edit != "I":
                break
    if last:
        while before in (SYSTEM, USER):
            edits.append("I")
            before = TURN_TO[before]
    return "".join(edits), before


def _turns(row: dict) -> list[tuple[str, str]]:
    return list(zip(row["initials"], row["faults"]))


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every stretch, the costs from each speaker before it to each one at its end."""
    for batch in batches:
        costs = []
        for row in batch.select(["initials", "faults"]).to_pylist():
            ends = [[0 if s == e else NEVER for s in range(4)] for e in range(4)]
            costs.append([c for end in ends for c in costs_through(_turns(row), end)[0]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("chat"), batch.column("stretch"), pa.array(costs, pa.list_(pa.int64()))],
            ["chat", "stretch", "costs"],
        )


_CHECKPOINTS = pa.list_(pa.struct([("stretch", pa.int64()), ("after", pa.list_(pa.int64())), ("last", pa.bool_())]))


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the crossings of a conversation, the costs behind each of its stretches."""
    for batch in batches:
        found = []
        for crossings in batch.column("crossings").to_pylist():
            after, points = np.array(ENDING), []
            for c in reversed(crossings):
                points.append({"stretch": c["stretch"], "after": after.tolist(), "last": not points})
                after = (np.array(c["costs"]).reshape(4, 4) + after[:, None]).min(axis=0)
            found.append(points[::-1])
        yield pa.RecordBatch.from_arrays([batch.column("chat"), pa.array(found, _CHECKPOINTS)], ["chat", "points"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each stretch ends, by the speaker before it."""
    for batch in batches:
        ends = []
        for row in batch.select(["initials", "faults", "after"]).to_pylist():
            turns = _turns(row)
            table = costs_through(turns, row["after"])
            ends.append([walk(turns, table, s, False)[1] for s in range(4)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("chat"), batch.column("stretch"), pa.array(ends, pa.list_(pa.int32()))],
            ["chat", "stretch", "ends"],
        )


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The speaker before each stretch of a conversation."""
    entry = pa.list_(pa.struct([("stretch", pa.int64()), ("enter", pa.int32())]))
    for batch in batches:
        found = []
        for stretches in batch.column("stretches").to_pylist():
            speaker, out = START, []
            for s in stretches:
                out.append({"stretch": s["stretch"], "enter": speaker})
                speaker = s["ends"][speaker]
            found.append(out)
        yield pa.RecordBatch.from_arrays([batch.column("chat"), pa.array(found, entry)], ["chat", "entries"])


def rendered(edits: str, roles: list[str], texts: list[str], before: int) -> list[str]:
    """The turns that edits leave, as ``role:text``."""
    out, at = [], 0
    for edit in edits:
        if edit == "K":
            out.append(f"{roles[at]}:{texts[at]}")
            before = NEXT[before][roles[at][:1]]
        elif edit != "D":
            before = TURN_TO[before]
            out.append(f"{NAMES[before]}:{texts[at] if edit == 'R' else ''}")
        at += edit != "I"
    return out


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make the edits of each stretch."""
    for batch in batches:
        edits, costs, kept = [], [], []
        for row in batch.to_pylist():
            turns, enter = _turns(row), row["enter"]
            table = costs_through(turns, row["after"])
            done, leave = walk(turns, table, enter, row["last"])
            edits.append(done)
            costs.append(table[0][enter] - (0 if row["last"] else row["after"][leave]))
            kept.append(rendered(done, row["roles"], row["texts"], enter))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("chat"), batch.column("stretch"),
                pa.array(edits, pa.string()), pa.array(costs, pa.int64()), pa.array(kept, pa.list_(pa.string())),
            ],
            ["chat", "stretch", "audit", "cost", "turns"],
        )


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each ``chat`` with ``at``, which rises with their order, in stored form.

    A sort by range spreads even one conversation with most of the rows over many tasks, and
    the row's number in the table tells repeated rows apart.
    """
    return stage(
        turns.select(
            F.struct(F.col("conv_id").cast("long").alias("id")).alias("chat"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.monotonically_increasing_id().alias("serial"),
        )
        .orderBy("chat", "turn", "role", "text", "serial")
        .drop("serial")
        .withColumn("at", F.monotonically_increasing_id()),
        "turns_in_order",
    )


def with_faults(ordered: DataFrame) -> DataFrame:
    """Stretches of turns with each turn's first fault: blank, duplicate, truncated, or none."""
    longest = ordered.groupBy("chat").count().agg(F.max("count")).first()[0] or 0
    stretch = F.expr(f"at DIV {max(STRETCH, math.isqrt(longest))}").alias("stretch")
    firsts = (
        ordered.groupBy("chat", "role", F.sha2("text", 256))
        .agg(F.min("at").alias("at"))
        .groupBy("chat", stretch)
        .agg(F.collect_set("at").alias("firsts"))
    )
    said = F.struct("at", "role", "text", F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(CUT_OFF).alias("cut"))
    fault = lambda s: (
        F.when(s["blank"], "blank")
        .when(~F.coalesce(F.array_contains("firsts", s["at"]), F.lit(False)), "duplicate")
        .when(s["cut"], "truncated")
        .otherwise("")
    )
    return stage(
        ordered.groupBy("chat", stretch)
        .agg(F.sort_array(F.collect_list(said)).alias("said"))
        .join(firsts, ["chat", "stretch"], "left")
        .select(
            "chat",
            "stretch",
            F.col("said.role").alias("roles"),
            F.col("said.text").alias("texts"),
            F.transform("said.role", lambda r: F.substring(r, 1, 1)).alias("initials"),
            F.transform("said", fault).alias("faults"),
        ),
        "chat_stretches",
    )


def edited(stretches: DataFrame) -> DataFrame:
    """``chat, stretch, audit, cost, turns``: the edits of every stretch and what they leave."""
    shape = stretches.select("chat", "stretch", "initials", "faults")
    points = stage(
        shape.mapInArrow(_crossings, f"{CHAT}, stretch long, costs array<long>")
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("crossings"))
        .mapInArrow(_checkpoints, f"{CHAT}, points array<struct<stretch: long, after: array<long>, last: boolean>>")
        .select("chat", F.inline("points")),
        "chat_checkpoints",
    )
    entries = (
        shape.join(points, ["chat", "stretch"])
        .mapInArrow(_ends, f"{CHAT}, stretch long, ends array<int>")
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "ends"))).alias("stretches"))
        .mapInArrow(_entries, f"{CHAT}, entries array<struct<stretch: long, enter: int>>")
        .select("chat", F.inline("entries"))
    )
    return (
        stretches.join(entries.join(points, ["chat", "stretch"]), ["chat", "stretch"])
        .mapInArrow(_edit, f"{CHAT}, stretch long, audit string, cost long, turns array<string>")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every conversation, from its stretches in order, one at a time in memory."""
    now, digest, empty = None, None, True

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([now], pa.struct([("id", pa.int64())])), pa.array([digest.hexdigest()])], ["chat", "repaired_sha256"]
        )

    for batch in batches:
        for chat, turns in zip(batch.column("chat").to_pylist(), batch.column("turns")):
            if now != chat:
                if now:
                    yield row()
                now, digest, empty = chat, hashlib.sha256(), True
            for turn in turns.as_py():
                digest.update(("" if empty else "\n").encode() + turn.encode())
                empty = False
    if now:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow each other by
    number, those without one first, equal ones by role and text.  A null role or text is
    empty, and turns without a ``conv_id`` are one conversation.  Returns per conversation:

    * ``gaps``: numbers missing between its first and last turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault;
    * ``illegal``: neighbours that may not follow each other;
    * ``cost`` and ``audit``: the edits, K(eep), R(elabel), D(elete) and I(nsert), in order;
    * ``repaired_sha256`` of the sound conversation, a line ``role:text`` per turn.

    ``edited(with_faults(in_order(turns)))`` has the repaired turns themselves.
    """
    ship_code(turns.sparkSession)
    ordered = in_order(turns)
    stretches = with_faults(ordered)
    repaired = stage(edited(stretches), "chat_repaired")
    numbers = ordered.groupBy("chat").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    of = lambda fault: F.size(F.filter("faults", lambda f: f == fault)).cast("long").alias(fault)
    # Neighbours within a stretch here; those on both sides of a seam below.
    within = "size(filter(sequence(1, size({0}) - 1), i -> i > 0 AND concat({1}, {2}) NOT IN ('su', 'ua', 'au')))"
    inner = F.expr("IF(size(initials) < 2, 0, " + within.format("initials", "initials[i - 1]", "initials[i]") + ")")
    seams = F.expr("IF(size(edges) < 2, 0, " + within.format("edges", "edges[i - 1].last", "edges[i].first") + ")")
    edge = F.struct("stretch", F.element_at("initials", 1).alias("first"), F.element_at("initials", -1).alias("last"))
    faults = (
        stretches.select("chat", of("blank"), of("duplicate"), of("truncated"), inner.alias("illegal"), edge.alias("edge"))
        .groupBy("chat")
        .agg(
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
            F.sort_array(F.collect_list("edge")).alias("edges"),
        )
        .withColumn("illegal", F.col("illegal") + seams)
        .drop("edges")
    )
    parts = F.sort_array(F.collect_list(F.struct("stretch", "audit")))
    audits = repaired.groupBy("chat").agg(F.sum("cost").alias("cost"), F.array_join(parts["audit"], "").alias("audit"))
    digests = (
        repaired.select("chat", "stretch", "turns")
        .repartition("chat")
        .sortWithinPartitions("chat", "stretch")
        .select("chat", "turns")
        .mapInArrow(_digests, f"{CHAT}, repaired_sha256 string")
    )
    return (
        numbers.join(faults, "chat")
        .join(audits, "chat")
        .join(digests, "chat")
        .select(
            F.col("chat.id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal",
            "cost", "audit", "repaired_sha256",
        )
    )

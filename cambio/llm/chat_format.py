"""Chat formatting with repairs of the cheapest kind.

A conversation may open with a system turn, after which user and assistant take turns,
beginning with the user.  Turns that break this order are merged with the one before,
given another role, or preceded by an empty turn.  Every repair has a cost, and dynamic
programming over the last speaker finds the repairs with the smallest sum.  A conversation
in order stays as it is.

The costs of a stretch of turns are a small table: from each speaker before it to each
speaker at its end.  Tables of consecutive stretches combine, so a conversation of any
length is worked on in parts by many tasks, at the same cost as in one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.tables import read
from cambio.session import stage

#: Speakers; the first is the state before any turn.
ROLES = ("start", "system", "user", "assistant")
#: Other names of roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
#: Who may follow whom.
LEGAL = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1, 2, 3, 1

#: Turns in one part of a conversation, which one task works on.
PART_TURNS = 4096
OPEN, CLOSE, JOINT = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"

_NEVER = 1 << 40


def _moves() -> tuple[np.ndarray, dict[tuple[int, int], list[int]]]:
    """Cost of one more turn from each speaker to each, and the empty turns that it needs."""
    cost, empty = np.full((4, 4), _NEVER, np.int64), {}
    for s in range(4):
        for t in range(1, 4):
            if (ROLES[s], ROLES[t]) in LEGAL:
                cost[s, t] = 0
            elif s == t:
                cost[s, t] = MERGE
            else:
                for x in range(1, 4):
                    if {(ROLES[s], ROLES[x]), (ROLES[x], ROLES[t])} <= LEGAL and cost[s, t] > INSERT:
                        cost[s, t], empty[s, t] = INSERT, [x]
    return cost, empty


STEP, EMPTY = _moves()


def turn_costs(role: int) -> np.ndarray:
    """Costs of a turn labelled ``role`` (0 if unknown), by the speaker before and its own."""
    named = np.full(4, NAME_UNKNOWN if role == 0 else RELABEL, np.int64)
    if role:
        named[role] = 0
    return np.minimum(STEP + named, _NEVER)


TURN = [turn_costs(r) for r in range(4)]


def then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The costs of two stretches in a row."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), _NEVER)


def cheapest(tables: Sequence[np.ndarray], enter: int = 0, leave: int | None = None) -> list[int]:
    """Speakers after each stretch on the cheapest way from ``enter``; ties go to the first role."""
    best, back = np.full(4, _NEVER, np.int64), []
    best[enter] = 0
    for t in tables:
        ways = best[:, None] + t
        back.append(ways.argmin(axis=0))
        best = np.minimum(ways.min(axis=0), _NEVER)
    state = int(best.argmin()) if leave is None else leave
    out = []
    for b in reversed(back):
        out.append(state)
        state = int(b[state])
    return out[::-1]


def render(roles: Sequence[int], texts: Sequence[str], enter: int, leave: int | None, last: bool) -> dict:
    """The text of one part of a conversation and the repairs in it."""
    out, before = [], enter
    counts = {"merged": 0, "relabelled": 0, "inserted": 0, "cost": 0}
    for role, text, speaker in zip(roles, texts, cheapest([TURN[r] for r in roles], enter, leave)):
        text = text.replace("<|im_", "<| im_")  # a text can't open or close a turn
        counts["cost"] += int(TURN[role][before, speaker])
        if speaker == before:
            out += [JOINT, text]
            counts["merged"] += 1
        else:
            empty = EMPTY.get((before, speaker), [])
            counts["inserted"] += len(empty)
            for s in [*empty, speaker]:
                out += [CLOSE] * bool(before) + [OPEN.format(ROLES[s])]
                before = s
            out.append(text)
        counts["relabelled"] += role != speaker
        before = speaker
    return {"text": "".join(out + [CLOSE] * last), **counts}


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for roles in batch.column("roles").to_pylist():
            total = TURN[roles[0]]
            for r in roles[1:]:
                total = then(total, TURN[r])
            found.append(total.ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("part"), pa.array(found, pa.list_(pa.int64()))],
            ["conv_id", "part", "costs"],
        )


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The speakers before and after each part of a conversation."""
    way = pa.list_(pa.struct([("part", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())]))
    for batch in batches:
        found = []
        for parts in batch.column("parts").to_pylist():
            leave = cheapest([np.array(p["costs"]).reshape(4, 4) for p in parts])
            found.append(
                [
                    {"part": p["part"], "enter": a, "leave": b, "last": p is parts[-1]}
                    for p, a, b in zip(parts, [0, *leave], leave)
                ]
            )
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, way)], ["conv_id", "ways"])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [
            render(r["roles"], r["texts"], r["enter"], r["leave"], r["last"])
            for r in batch.select(["roles", "texts", "enter", "leave", "last"]).to_pylist()
        ]
        column = lambda k, t: pa.array([d[k] for d in done], t)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                batch.column("part"),
                pa.array([len(r) for r in batch.column("roles")], pa.int64()),
                *(column(k, pa.int64()) for k in ("merged", "relabelled", "inserted", "cost")),
                column("text", pa.string()),
            ],
            ["conv_id", "part", "n_turns", "merged", "relabelled", "inserted", "cost", "text"],
        )


def role_number(role: Column) -> Column:
    """The place of a role in ``ROLES``, 0 for any other text and for null."""
    name = F.lower(F.trim(role.cast("string")))
    out = F.when(name == ROLES[1], 1)
    for other, number in [(r, i) for i, r in enumerate(ROLES) if i > 1] + [(a, ROLES.index(r)) for a, r in ALIASES.items()]:
        out = out.when(name == other, number)
    return out.otherwise(0)


def format_chats(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair the roles of every conversation and render it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns a row per
    conversation: the numbers of turns and of each repair, their cost, and ``text``.  Turns
    without a number come last, those with equal numbers by role and text, and none is
    dropped.  A null text is empty.  Turns without a ``conv_id`` are one conversation.
    """
    # Sorted by range, even one conversation with most of the turns is spread over many tasks.
    ordered = stage(
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            role_number(F.col("role")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.monotonically_increasing_id().alias("serial"),
        )
        .orderBy("conv_id", F.asc_nulls_last("turn"), "role", "text", "serial")
        .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")),
        "chat_turns",
    )
    parts = stage(
        ordered.groupBy("conv_id", F.expr(f"at DIV {part_turns}").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("said"))
        .select("conv_id", "part", F.col("said.role").alias("roles"), F.col("said.text").alias("texts")),
        "chat_parts",
    )
    ways = (
        parts.select("conv_id", "part", "roles")
        .mapInArrow(_tables, "conv_id long, part long, costs array<long>")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
        .mapInArrow(_ways, "conv_id long, ways array<struct<part: long, enter: int, leave: int, last: boolean>>")
        .select(F.col("conv_id").alias("of"), F.inline("ways"))
        .withColumnRenamed("part", "of_part")
    )
    rendered = (
        parts.join(ways, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .select("conv_id", "part", "roles", "texts", "enter", "leave", "last")
        .mapInArrow(
            _render,
            "conv_id long, part long, n_turns long, merged long, relabelled long, inserted long, cost long, text string",
        )
    )
    in_order = F.sort_array(F.collect_list(F.struct("part", "text")))
    return rendered.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("n_turns", "merged", "relabelled", "inserted", "cost")],
        F.array_join(in_order["text"], "").alias("text"),
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training texts."""
    return format_chats(read(spark, data_dir, "conversations"))

"""Conversation repair against a search over all edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from cambio.llm import chat_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, at string, stretch int"
GAP = "\x20\x09\x0a\x0b\x0c\x0d"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.strip(GAP)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(turns, faults):
    """Cost, edits and lines of the cheapest sound conversation, the ASCII-least edits first."""

    @lru_cache(None)
    def best(i, said, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return 0, "", ()
        options = []
        grow = lambda c: _short(said + c)
        if inserted < 3:
            for c, name in (("u", "user"), ("a", "assistant")):
                if _legal(said + c):
                    cost, edits, lines = best(i, grow(c), inserted + 1)
                    options.append((cost + 3, "I" + edits, (f"{name}:",) + lines))
        if i < len(turns):
            role, text = turns[i]
            cost, edits, lines = best(i + 1, said, 0)
            options.append((cost + 4, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and _legal(said + role[:1]):
                    cost, edits, lines = best(i + 1, grow(role[:1]), 0)
                    options.append((cost + extra, "K" + edits, (f"{role}:{text}",) + lines))
                for c, name in (("u", "user"), ("a", "assistant")):
                    if _legal(said + c):
                        cost, edits, lines = best(i + 1, grow(c), 0)
                        options.append((cost + extra + 3, "R" + edits, (f"{name}:{text}",) + lines))
        return min(options, default=(1 << 30, "", ()))

    return best(0, "", 0)


def _legal(said):
    return re.fullmatch("s?(ua)*u?", said) is not None


def _short(said):
    """The same place in the pattern, with fewer rounds before it."""
    return said.replace("uaua", "ua")


def _plain(rows):
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, said in chats.items():
        said.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        turns = [t[2:] for t in said]
        faults = _faults(turns)
        numbers = {t[1] for t in said if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, edits, lines = _cheapest(tuple(turns), tuple(faults))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv_id] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)
    return out


def _rows(rng, chats, most):
    rows = []
    for conv_id in chats:
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant"] if rng.random() < 0.3 else [["user", "assistant"][turn % 2]])
            role = rng.choice(["system", "tool", None, "ux"]) if rng.random() < 0.1 else role
            text = rng.choice(["Yes.", "No!", f"Line {turn}?", "cut off", " \n", "", None, "Done. \n", "é", " ", "a.\n\n"])
            rows.append((conv_id, rng.choice([turn, turn, turn + 2, None]) if rng.random() < 0.2 else turn, role, text))
    return rows


@pytest.mark.parametrize("stretch", [1, 3, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(R, "STRETCH", stretch)
    monkeypatch.setattr(R.math, "isqrt", lambda n: 1)
    rows = _rows(random.Random(stretch), [None, *range(80)], 14)
    rows += rows[:5]  # repeated rows
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in R.repair_report(df).collect()}
    assert got == _plain(rows)


def test_long_conversation_in_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(R, "STRETCH", 7)
    rng = random.Random(4)
    rows = [(1, i, ["user", "assistant"][i % 2] if rng.random() < 0.9 else "user", f"Answer {i}.") for i in range(220)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert [tuple(r[1:]) for r in R.repair_report(df).collect()] == [_plain(rows)[1]]


def test_no_turns(spark):
    assert R.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

"""The repair of conversations against a search over every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from scanfold.llm.conversations import repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string, seen string"
ROLE = {"s": "system", "u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best_repair(turns):
    """Least (cost, letters) and its lines, from every edit of every turn; the roles so far are matched by a pattern."""
    marks = faults(turns)

    @cache
    def rest(i, so_far, inserted):
        out = [(0, "", ())] if i == len(turns) and re.fullmatch("(s?(ua)+)?", so_far) else []

        def add(cost, letter, role, text, at, inserted=0):
            now = so_far + role[:1]
            if re.fullmatch("s?(ua)*u?", now):
                now = re.sub("uau", "u", now)  # pairs before the last make no difference
                found = rest(at, now, inserted)
                if found:
                    out.append((cost + found[0], letter + found[1], ((f"{role}:{text}",) if role else ()) + found[2]))
        if inserted < 2:
            for role in ("user", "assistant"):
                add(2, "I", role, "", i, inserted + 1)
        if i < len(turns):
            role, text = turns[i]
            add(3, "D", "", "", i + 1)
            if marks[i] not in ("blank", "duplicate"):
                extra = marks[i] == "truncated"
                if role[:1] in ROLE:
                    add(extra, "K", role, text, i + 1)
                for new in ("user", "assistant"):
                    add(2 + extra, "R", new, text, i + 1)
        return min(out, default=None)
    return rest(0, "", 0)


def expected(rows):
    """The report of one conversation by its definition."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [(r[1] or " ", " " if r[2] is None else r[2]) for r in rows]
    numbers = {r[0] for r in rows} - {None}
    marks = faults(turns)
    illegal = sum((a[0] + b[0])[:1] + b[0][:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, letters, lines = best_repair(tuple(turns))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(marks.count(m) for m in ("blank", "duplicate", "truncated")),
            illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def report(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_against_every_edit(spark):
    r = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(r.randrange(1, 7)):
            role = r.choice(["user", "assistant", "system", "user", "assistant", None, "tool"])
            text = r.choice([f"Hello {r.random()}.", f"Hello {r.random()}", "Hé!", "", " \n", None, "And then?"])
            rows.append((conv, r.choice([turn, turn, turn + 1, None]), role, text, "x", "y"))
    got = report(repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    want = {}
    for conv in range(300):
        want[conv] = expected([row[1:4] for row in rows if row[0] == conv])
    assert got == want


def test_long_and_repeated_conversations(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.", "", "") for i in range(5_000)]
    sound = hashlib.sha256("\n".join(f"{t[2]}:{t[3]}" for t in turns).encode()).hexdigest()
    got = report(repairs(spark.createDataFrame(turns, SCHEMA)))
    assert got == {1: (0, 0, 0, 0, 0, 0, "K" * 5_000, sound)}
    got = report(repairs(spark.createDataFrame(turns + turns[::-1], SCHEMA)))
    assert got[1][:3] == (0, 0, 5_000) and got[1][5:] == (15_000, "KD" * 5_000, sound)
    assert report(repairs(spark.createDataFrame([], SCHEMA))) == {}

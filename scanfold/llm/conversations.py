"""Repair of conversations: the cheapest edits that make the turns of every conversation alternate again.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each at
an integer price, so the edits of a conversation are a path through a lattice: a node
is a number of turns read and the role written last. Shortest paths come from the
auction algorithm: every node holds a price, a path is extended along an arc whose
cost the prices pay exactly and else contracted after raising the price of its last
node. When all nodes are reached, prices are distances, and the arcs they pay exactly are the
cheapest edits, of which the trace takes the first in the order of their letters.

Rows of one turn are taken in the order of role and text. A null role or text
counts as one space. A conversation with repeated rows has them deleted. Columns
besides the four read are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.llm.common import SPACES

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What has been written last: nothing, a system, a user or an assistant turn. NEXT
# gives, by the initial of a turn's role, what may follow; ANSWER the role that an edit gives.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ANSWER = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def arcs(node: int, initials: str, faults: bytes) -> list[tuple[str, int, int]]:
    """(edit, cost, next node) of every edit at ``node``, in the order of the edits' letters.

    Node ``4 * i + last`` has read ``i`` turns; the node after all others ends the conversation.
    """
    i, last = divmod(node, 4)
    answer = ANSWER[last]
    if i == len(faults):
        end = [("", 0, node - last + 4)] if last in (START, ASSISTANT) else []
        return [*end, (INSERT, INSERT_COST, node - last + answer)]
    out = [(DELETE, DELETE_COST, node + 4), (INSERT, INSERT_COST, node - last + answer)]
    if faults[i] not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (faults[i] == TRUNCATED)
        if initials[i] in NEXT[last]:
            out.append((KEEP, extra, node + 4 - last + NEXT[last][initials[i]]))
        out.append((REROLE, REROLE_COST + extra, node + 4 - last + answer))
    return out


def prices(initials: str, faults: bytes) -> array:
    """The least cost from every node to the end, by auction.

    Later turns are auctioned first, so a path ends as soon as it meets a node with a
    final price. Every way to the end passes the next turn, so the least price there is a
    sound opening price, and the work grows with the number of turns only.
    """
    end = 4 * len(faults) + 4
    price, final = array("q", bytes(8 * (end + 1))), bytearray(end + 1)
    final[end] = 1
    for turn in range(len(faults), -1, -1):
        if turn < len(faults):
            price[4 * turn:4 * turn + 4] = array("q", 4 * [min(price[4 * turn + 4:4 * turn + 8])])
        for origin in range(4 * turn, 4 * turn + 4):
            path = [origin]
            while not final[path[-1]]:
                node = path[-1]
                bid, best = min((cost + price[to], to) for _, cost, to in arcs(node, initials, faults))
                if price[node] < bid:
                    price[node] = bid
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(best)
            for node in path:
                final[node] = 1
    return price


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str, bytes]:
    """Cost and letters of the cheapest edits, the first in ASCII order among equals, and the role each one leaves."""
    price = prices(initials, faults)
    node, letters, roles = 0, [], bytearray()
    while node != len(price) - 1:
        edit, _, node = next(a for a in arcs(node, initials, faults) if a[1] + price[a[2]] == price[node])
        letters.append(edit)
        roles.append(node % 4)
    return price[0], "".join(letters), bytes(roles)


class _Conversation:
    """What is known of a conversation while its rows pass: first one narrow row for each turn, then the texts in the same order."""

    def __init__(self, key: int | None):
        self.key = key
        self.seen: set[tuple[str, bytes]] = set()
        self.turns: list[int] = []  # the first and last number, and how many there are
        self.initials: list[str] = []
        self.faults = bytearray()
        self.illegal = 0
        self.edits: Iterator[tuple[str, int]] | None = None
        self.hash, self.written = hashlib.sha256(), False

    def turn(self, number: int | None, role: str, digest: bytes, fault: int) -> None:
        if number is not None and (not self.turns or number != self.turns[1]):
            self.turns = [self.turns[0], number, self.turns[2] + 1] if self.turns else [number, number, 1]
        if fault != BLANK and (role, digest) in self.seen:
            fault = DUPLICATE
        self.seen.add((role, digest))
        if self.initials and self.initials[-1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initials.append(role[:1] or " ")
        self.faults.append(fault)

    def solve(self) -> None:
        self.cost, self.audit, roles = cheapest_edits("".join(self.initials), self.faults)
        self.seen.clear()
        self.edits = iter(zip(self.audit, roles))

    def put(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.written else "") + role + ":" + text).encode("utf-8", "surrogatepass"))
        self.written = True

    def text(self, role: str, text: str) -> None:
        """Writes the turn as its edit leaves it, after the turns inserted before it."""
        if self.edits is None:
            self.solve()
        for edit, new in self.edits:
            if edit == INSERT:
                self.put(ROLES[new], "")
                continue
            if edit != DELETE:
                self.put(role if edit == KEEP else ROLES[new], text)
            return

    def report(self) -> tuple:
        for edit, new in self.edits:
            if edit == INSERT:
                self.put(ROLES[new], "")
        first, last, distinct = self.turns or (0, 0, 1)
        return (self.key, last - first + 1 - distinct, *(self.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
                self.illegal, self.cost, self.audit, self.hash.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in REPORT.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    now, done = None, []
    for batch in batches:
        for key, number, role, digest, fault, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "fault", "text"))):
            if now is None or key != now.key:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(key)
            if text is None:
                now.turn(number, role, digest, fault)
            else:
                now.text(role, text)
        if done:
            yield packed(done)
            done = []
    if now is not None:
        yield packed([now.report()])


def repairs(turns: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and cheapest repair.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` (role and text seen
    earlier) and ``truncated`` (no final ``.``, ``!`` or ``?``) count turns by their first
    fault, ``illegal`` the neighbours whose roles do not follow each other. ``audit`` has a
    letter for each edit (keep, rerole, delete, insert), ``cost`` their price and
    ``repaired_sha256`` the hash of the repaired ``role:text`` lines.

    All rows of a conversation pass through one task, since its hash is sequential. They pass
    sorted: first a narrow row for each turn, of which the task keeps some bytes, and then the
    texts, of which it keeps none. So a conversation may be longer than memory.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(F.translate(text, SPACES[1:], " " * len(SPACES[1:]))), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.left(text, F.lit(32)).alias("begin"), F.unhex(F.md5(text)).alias("digest"), fault.alias("fault"),
                        F.explode(F.array(F.lit(None).cast("string"), text)).alias("text"))
    order = ["conv_id", F.col("text").isNotNull(), "turn", "role", "begin", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).drop("begin").mapInArrow(_reports, REPORT)

"""The cheapest edits that make the turns of a conversation alternate again.

Turns may be blank, repeated, cut short or out of order.  A whole conversation has at most one system
turn, first, and then pairs of a user and an assistant turn.  Keeping a turn is free; giving it the
role of user or assistant, deleting it and inserting an empty turn have costs, and so has a kept turn
that is cut short.  Blank and repeated turns must go.

What a turn does to the cost depends only on its role and fault, so a conversation is a string over nine
symbols.  The strings of a batch are compressed by Re-Pair: the commonest pair of neighbours becomes a
new symbol, again and again.  Each symbol has one transfer matrix, which tells for every state before
and after it the least cost and the edits, held as a rope; that of a pair is the min-plus product of
two.  Conversations that share a stretch of symbols thus share its solution, also across batches.

Faults are found by Spark.  The rows of a conversation reach one task sorted, where they pass in batches:
it holds one batch, four running digests of the repaired text and the edits so far, however long the
conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

# States of the repaired conversation so far: nothing, system only, ends with user, ends with assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
WHOLE = (START, ASSISTANT)
# The state after an inserted or re-roled turn, which takes the role that comes next.
NEXT = (USER, USER, ASSISTANT, USER)
# Where a kept turn leads, by its role's initial: state before -> state after.
KEPT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
    "": {},
}
INITIALS = tuple(KEPT)
MUST_GO = 8  # symbols 0-7: an initial, and 4 more if cut short
IN_ORDER = ("su", "ua", "au")
WORD = r"[^\x20\x09-\x0D]"
MOST_RULES = 20_000

ROWS_SCHEMA = (
    "conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, "
    "cost BIGINT, audit STRING, repaired_sha256 STRING"
)

# The edits of an entry: a string, or two ropes in order.
Rope = str | tuple["Rope", "Rope"]
Matrix = dict[int, dict[int, tuple[int, Rope]]]


def edits(rope: Rope) -> str:
    """The edits of a rope as one string."""
    parts, ahead = [], [rope]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            ahead += (part[1], part[0])
    return "".join(parts)


def _offer(row: dict[int, tuple[int, Rope]], state: int, cost: int, rope: Rope) -> bool:
    """Keep the cheaper way to a state, of equals the one whose edits sort first; tells if it is new."""
    known = row.get(state)
    better = known is None or cost < known[0] or (cost == known[0] and edits(rope) < edits(known[1]))
    if better:
        row[state] = (cost, rope)
    return better


def product(a: Matrix, b: Matrix) -> Matrix:
    """The transfer matrix of two stretches, one after the other."""
    out: Matrix = {}
    for before, row in a.items():
        out[before] = {}
        for between, (cost, rope) in row.items():
            for after, (more, rest) in b[between].items():
                _offer(out[before], after, cost + more, (rope, rest) if rope and rest else rope or rest)
    return out


def _inserted() -> Matrix:
    """Any number of inserted turns; a third one would only lead back."""
    out: Matrix = {}
    for before in STATES:
        state, out[before] = before, {}
        for count in range(3):
            _offer(out[before], state, INSERT * count, "I" * count)
            state = NEXT[state]
    return out


INSERTED = _inserted()


def _of_turn(symbol: int) -> Matrix:
    """Inserted turns and then the turn itself."""
    out: Matrix = {state: {state: (DELETE, "D")} for state in STATES}
    if symbol != MUST_GO:
        extra, kept = CUT_SHORT * (symbol // 4), KEPT[INITIALS[symbol % 4]]
        for before in STATES:
            _offer(out[before], NEXT[before], REROLE + extra, "R")
            if before in kept:
                _offer(out[before], kept[before], extra, "K")
    return product(INSERTED, out)


@dataclass
class TurnGrammar:
    """Re-Pair rules over turn symbols, with one transfer matrix each."""

    matrices: list[Matrix] = field(default_factory=lambda: [_of_turn(s) for s in range(MUST_GO + 1)])
    rules: dict[tuple[int, int], int] = field(default_factory=dict)

    def rule(self, left: int, right: int) -> int:
        """The symbol of a pair, with its matrix worked out the first time."""
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def solve(self, symbols: np.ndarray, first: np.ndarray) -> list[Matrix]:
        """The matrix of each conversation; ``first`` marks where one begins."""
        if len(self.matrices) > MOST_RULES:  # start afresh, so that memory stays bounded
            del self.matrices[MUST_GO + 1 :]
            self.rules.clear()
        symbols, first = symbols.astype(np.int64), first.copy()
        while len(symbols) > 1:
            pairs = np.where(first[1:], -1, (symbols[:-1] << 32) | symbols[1:])
            found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(found) or counts.max() < 2:
                break
            pair = int(found[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            # Of overlapping places, as in a run of one symbol, every second one is replaced.
            run = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
            start = at[np.searchsorted(run, np.arange(run[-1] + 1))]
            at = at[(at - start[run]) % 2 == 0]
            symbols[at] = self.rule(pair >> 32, pair & 0xFFFFFFFF)
            symbols, first = np.delete(symbols, at + 1), np.delete(first, at + 1)
        out: list[Matrix] = []
        for symbol, begins in zip(symbols.tolist(), first.tolist(), strict=True):
            out.append(self.matrices[symbol] if begins else product(out.pop(), self.matrices[symbol]))
        return out


@dataclass
class Way:
    """A repair up to some turn: its cost, its edits, and the digest of the text it leaves."""

    cost: int = 0
    rope: Rope = ""
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)

    def on(self, state: int, cost: int, rope: Rope, roles: list[str], texts: list[str]) -> Way:
        """This way from ``state`` on through further turns, edited as ``rope`` says."""
        digest, turn = self.digest.copy(), 0
        for edit in edits(rope):
            if edit != "D":
                role = "assistant" if NEXT[state] == ASSISTANT else "user"
                line = "\n" if state != START else ""
                if edit == "I":
                    line += role + ":"
                else:
                    line += (roles[turn] if edit == "K" else role) + ":" + texts[turn]
                state = KEPT[roles[turn][:1]][state] if edit == "K" else NEXT[state]
                digest.update(line.encode("utf-8", "surrogatepass"))
            turn += edit != "I"
        return Way(self.cost + cost, (self.rope, rope), digest)


@dataclass
class Conversation:
    """What is known of a conversation after some of its turns."""

    conv_id: int
    ways: dict[int, Way] = field(default_factory=lambda: {START: Way()})
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    turns: int = 0
    least: int | None = None
    last_turn: int | None = None
    last_initial: str | None = None

    def add(self, rows: dict[str, list], faults: np.ndarray) -> None:
        """Count the faults, gaps and order of further turns."""
        self.counts[:3] += np.bincount(faults, minlength=4)[1:]
        for turn in rows["turn"]:
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.least = turn if self.least is None else self.least
                self.last_turn = turn
        for initial in rows["initial"]:
            self.counts[3] += self.last_initial is not None and self.last_initial + initial not in IN_ORDER
            self.last_initial = initial

    def _onward(self, matrix: Matrix) -> tuple[dict, dict]:
        """The least cost and edits to every state, and the last step there."""
        best: dict[int, tuple[int, Rope]] = {}
        steps: dict[int, tuple[int, int, Rope]] = {}
        for before, way in self.ways.items():
            for after, (cost, rope) in matrix[before].items():
                if _offer(best, after, way.cost + cost, (way.rope, rope)):
                    steps[after] = (before, cost, rope)
        return best, steps

    def go_on(self, matrix: Matrix, roles: list[str], texts: list[str]) -> None:
        """The best way to every state after further turns."""
        _, steps = self._onward(matrix)
        self.ways = {
            after: self.ways[step[0]].on(*step, roles, texts) for after, step in steps.items()
        }

    def result(self, matrix: Matrix, roles: list[str], texts: list[str]) -> tuple:
        """The conversation's row, after its last turns."""
        best, steps = self._onward(product(matrix, INSERTED))
        chosen: dict[int, tuple[int, Rope]] = {}
        for state in WHOLE:
            if state in best and _offer(chosen, START, *best[state]):
                step = steps[state]
        way = self.ways[step[0]].on(*step, roles, texts)
        gaps = self.last_turn - self.least + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.counts.tolist(), way.cost, edits(way.rope), way.digest.hexdigest())


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and turn to one row per conversation."""
    grammar, open_one = TurnGrammar(), None
    names = [f.split()[0] for f in ROWS_SCHEMA.split(", ")]
    nothing: Matrix = {state: {state: (0, "")} for state in STATES}
    for batch in batches:
        if not len(batch):
            continue
        ids, symbols = batch["conv_id"].to_numpy(), batch["symbol"].to_numpy()
        faults = batch["fault"].to_numpy()
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        starts = [*np.flatnonzero(first).tolist(), len(ids)]
        done = []
        for k, matrix in enumerate(grammar.solve(symbols, first)):
            start, end = starts[k], starts[k + 1]
            rows = {c: batch[c].slice(start, end - start).to_pylist() for c in ("turn", "initial", "role", "text")}
            if open_one is None or open_one.conv_id != ids[start]:
                if open_one is not None:
                    done.append(open_one.result(nothing, [], []))
                open_one = Conversation(int(ids[start]))
            open_one.add(rows, faults[start:end])
            if end < len(ids):
                done.append(open_one.result(matrix, rows["role"], rows["text"]))
                open_one = None
            else:  # the next batch may go on with it
                open_one.go_on(matrix, rows["role"], rows["text"])
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], _arrow_schema())
    if open_one is not None:
        row = open_one.result(nothing, [], [])
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], _arrow_schema())


def _arrow_schema() -> pa.Schema:
    kinds = {"BIGINT": pa.int64(), "STRING": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in ROWS_SCHEMA.split(", "))])


def _symbol(initial: Column, fault: Column) -> Column:
    place = F.coalesce(
        *[F.when(initial == letter, F.lit(i)) for i, letter in enumerate(INITIALS) if letter],
        F.lit(INITIALS.index("")),
    )
    return F.when(fault.isin(1, 2), F.lit(MUST_GO)).otherwise(place + F.when(fault == 3, 4).otherwise(0))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) its faults and repair.

    ``gaps`` counts the missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault; ``illegal`` the neighbours out of order.  ``audit`` holds the initials of the
    cheapest edits (Keep, Rerole, Delete, Insert), of equals those that sort first, ``cost`` what they
    cost, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    Turns go by number, those without one first; turns of one number by role and text.  A NULL role or
    text counts as one space.  Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may list ids that shall have a row even if they have no turn."""
    text_or_space = {c: F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")}
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *text_or_space.values()
    )
    # All rows of a conversation share a task from here on; both sorts below take place there.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    seen = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(~F.col("text").rlike(WORD), 1)
        .when(F.col("copy") > 1, 2)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3)
        .otherwise(0)
    )
    marked = seen.withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1))
    ready = marked.select(
        "conv_id", "turn", "role", "text", "initial", "fault",
        _symbol(F.col("initial"), F.col("fault")).alias("symbol"),
    )
    found = ready.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, ROWS_SCHEMA)
    if conversations is None:
        return found
    nothing = Conversation(0).result({state: {state: (0, "")} for state in STATES}, [], [])
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
    empty = zip(found.columns[1:], nothing[1:], strict=True)
    return ids.join(found, "conv_id", "left").select("conv_id", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in empty])

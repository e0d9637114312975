"""Repair of the turn structure of conversations, at the least cost.

A repaired conversation may open with a system turn and then alternates between user and assistant,
ending with the assistant. Turns are kept, given another role, deleted or inserted. A Viterbi search
over the roles that may come next finds the cheapest edits. Its backpointers form a tree with reference
counts; as soon as all survivors share an ancestor, the edits up to it are final and leave the tree. Of
equally cheap ways the one whose edits come first as text is taken, which compares all of what is not
final yet: survivors are kept in that order, so a step compares only its own edits.

Long conversations are cut into stretches, each searched in a task of its own from every state it may be
entered in. One task then joins the stretches in order, with the same search over whole stretches.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers of a stretch, and its most rows and characters.
STRETCH = 4096
PIECE_ROWS = 2048
PIECE_CHARS = 4 << 20
#: Shorter stretches are searched turn by turn where they are joined.
SEARCHED_ROWS = 256

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
#: From any state, an insertion and a deletion at most make up for not being in another. So a survivor
#: that costs more than this above the cheapest one cannot win.
MOST_APART = COST[INSERT] + COST[DELETE]
SPACE = " \t\n\v\f\r"

# States: nothing yet, after a system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ALLOWED = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_SPEAKER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ENDING = {NOTHING: {NOTHING: (0, "")}, SYSTEM: {ASSISTANT: (4, "II")}, USER: {ASSISTANT: (2, "I")}, ASSISTANT: {ASSISTANT: (0, "")}}

Ways = dict[int, dict[int, tuple[int, str]]]


@lru_cache(maxsize=None)
def turn_ways(kind: str) -> Ways:
    """From each state to each other, the best edits around one turn, with their cost.

    ``kind`` is the initial of the turn's role, upper case if the turn is truncated, or ``x`` if it
    must go. Turns are inserted only before one that stays, where they come last as text.
    """
    found: Ways = {}
    for state in range(4):
        best = found[state] = {state: (COST[DELETE], DELETE)}
        at, cost, edits = state, TRUNCATED * kind.isupper(), ""
        for _ in range(3 if kind != "x" else 0):
            steps = [(_SPEAKER[at], (cost + COST[REROLE], edits + REROLE))]
            if (at, kind.lower()) in _ALLOWED:
                steps.append((_ALLOWED[at, kind.lower()], (cost + COST[KEEP], edits + KEEP)))
            for to, way in steps:
                best[to] = min(best.get(to, way), way)
            at, cost, edits = _SPEAKER[at], cost + COST[INSERT], edits + INSERT
    return found


class _Node:
    """Edits that one or more survivors share."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: _Node | None, edits: list[str]):
        self.parent, self.edits, self.children = parent, edits, 0


class Search:
    """The cheapest edits into each state, from one state on."""

    def __init__(self, state: int = NOTHING):
        # State, cost and last edits of each survivor, in the order of their edits as text.
        self.survivors: list[tuple[int, int, _Node]] = [(state, 0, _Node(None, []))]

    def step(self, ways: Ways) -> None:
        best: dict[int, tuple[int, int, str]] = {}
        for rank, (state, cost, _) in enumerate(self.survivors):
            for to, (price, edits) in ways[state].items():
                way = (cost + price, rank, edits)
                if to not in best or way < best[to]:
                    best[to] = way
        most = min(best.values())[0] + MOST_APART
        former, self.survivors = self.survivors, []
        for to, (cost, rank, edits) in sorted(best.items(), key=lambda x: x[1][1:]):
            if cost > most:
                continue
            parent = former[rank][2]
            parent.children += 1
            self.survivors.append((to, cost, _Node(parent, [edits])))
        for _, _, node in former:
            while node is not None and not node.children:
                node = node.parent
                if node is not None:
                    node.children -= 1
        for _, _, node in self.survivors:
            while node is not None:
                # An only child takes over what its parent holds.
                while node.parent is not None and node.parent.children == 1:
                    parent = node.parent
                    parent.edits += node.edits
                    node.edits, node.parent = parent.edits, parent.parent
                node = node.parent

    def final(self) -> str:
        """Edits that all survivors share and that were not given out before."""
        node = self.survivors[0][2]
        while node.parent is not None:
            node = node.parent
        if not node.edits or node.children == 0 and len(self.survivors) > 1:
            return ""
        edits, node.edits = "".join(node.edits), []
        return edits

    def ways(self) -> dict[int, tuple[int, str]]:
        """The whole edits into each state, with their cost."""
        found = {}
        for state, cost, node in self.survivors:
            parts = []
            while node is not None:
                parts.append("".join(node.edits))
                node = node.parent
            found[state] = (cost, "".join(reversed(parts)))
        return found


def stretch_ways(kinds: str) -> Ways:
    """As :func:`turn_ways`, for a stretch of turns."""
    found = {}
    for state in range(4):
        search = Search(state)
        for kind in kinds:
            search.step(turn_ways(kind))
        found[state] = search.ways()
    return found


_PIECE = pa.schema(
    [("conv_id", pa.int64()), ("at", pa.int64()), ("piece", pa.int32()), ("kinds", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
    + [(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "turns", "first_turn", "last_turn")]
    + [("ways", pa.list_(pa.struct([("state", pa.int8()), ("to", pa.int8()), ("cost", pa.int64()), ("edits", pa.string())])))]
)
_PIECE_DDL = """conv_id long, at long, piece int, kinds string, roles array<string>, texts array<string>, blank long, duplicate long, truncated long,
    turns long, first_turn long, last_turn long, ways array<struct<state: tinyint, to: tinyint, cost: long, edits: string>>"""
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("edits", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("whole", pa.bool_()), *[(n, pa.int64()) for n in _COUNTS]])
_REPAIRED_DDL = "conv_id long, edits string, roles array<string>, texts array<string>, whole boolean, " + ", ".join(f"{n} long" for n in _COUNTS)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of sorted rows. A repeated turn's mark comes before the turns of its number."""
    own: dict | None = None
    marked: set[int] = set()
    marks_of = before = key = None
    size = 0

    def done(piece: dict) -> dict:
        piece["kinds"] = "".join(piece["kinds"])
        if len(piece["roles"]) >= SEARCHED_ROWS:
            piece["ways"] = [{"state": s, "to": t, "cost": c, "edits": e} for s, to in stretch_ways(piece["kinds"]).items() for t, (c, e) in to.items()]
        return piece

    for batch in batches:
        out = []
        for conv, stretch, at, turn, said, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "stretch", "at", "turn", "said", "role", "text"))):
            if (conv, at) != marks_of:
                marked, marks_of, before = set(), (conv, at), None
            if text is None:
                marked.add(said)
                continue
            if own is None or (conv, stretch) != key or len(own["roles"]) >= PIECE_ROWS or size >= PIECE_CHARS:
                number = own["piece"] + 1 if own and (conv, stretch) == key else 0
                if own:
                    out.append(done(own))
                own, key, size = {"conv_id": conv, "at": at, "piece": number, "kinds": [], "roles": [], "texts": [], "blank": 0, "duplicate": 0, "truncated": 0, "turns": 0, "first_turn": turn, "last_turn": None, "ways": None}, (conv, stretch), 0
            held = text.strip(SPACE)
            kind = role[:1] if role[:1] in ("s", "u", "a") else "o"
            if not held:
                own["blank"] += 1
                kind = "x"
            elif said in marked or said == before:
                own["duplicate"] += 1
                kind = "x"
            elif held[-1] not in ".!?":
                own["truncated"] += 1
                kind = kind.upper()
            if turn is not None and turn != own["last_turn"]:
                own["turns"] += 1
                own["last_turn"] = turn
                if own["first_turn"] is None:
                    own["first_turn"] = turn
            marked.add(said)
            own["kinds"].append(kind)
            own["roles"].append(role)
            own["texts"].append(text)
            size += len(text)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_PIECE)
    if own:
        yield pa.RecordBatch.from_pylist([done(own)], schema=_PIECE)


class _Repair:
    """One conversation, fed piece by piece."""

    def __init__(self, conv_id: int):
        self.conv_id, self.search, self.waiting = conv_id, Search(), deque()
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.turns, self.first, self.last, self.role, self.speaker = 0, None, None, None, None

    def add(self, piece: dict) -> dict:
        for c in ("blank", "duplicate", "truncated"):
            self.counts[c] += piece[c]
        for role in piece["roles"]:
            self.counts["illegal"] += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if piece["turns"]:
            self.turns += piece["turns"] - (self.last == piece["first_turn"])
            self.first = piece["first_turn"] if self.first is None else self.first
            self.last = piece["last_turn"]
        self.waiting.extend(zip(piece["roles"], piece["texts"]))
        if piece["ways"]:
            ways: Ways = {s: {} for s in range(4)}
            for w in piece["ways"]:
                ways[w["state"]][w["to"]] = (w["cost"], w["edits"])
            self.search.step(ways)
        else:
            for kind in piece["kinds"]:
                self.search.step(turn_ways(kind))
        return self._repaired(self.search.final())

    def finish(self) -> dict:
        self.search.step(_ENDING)
        cost, edits = min(self.search.ways().values())
        if self.turns:
            self.counts["gaps"] = self.last - self.first + 1 - self.turns
        return self._repaired(edits) | self.counts | {"cost": cost, "whole": True}

    def _repaired(self, edits: str) -> dict:
        roles, texts = [], []
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.waiting.popleft()
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = "assistant" if self.speaker == "u" else "user"
            self.speaker = role[:1]
            roles.append(role)
            texts.append(text)
        return {"conv_id": self.conv_id, "edits": edits, "roles": roles, "texts": texts, "whole": False} | dict.fromkeys(_COUNTS)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own: _Repair | None = None
    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            if own is None or own.conv_id != piece["conv_id"]:
                if own:
                    out.append(own.finish())
                own = _Repair(piece["conv_id"])
            part = own.add(piece)
            if part["edits"]:
                out.append(part)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_REPAIRED)
    if own:
        yield pa.RecordBatch.from_pylist([own.finish()], schema=_REPAIRED)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``, in order of ``turn``.

    A turn has at most one fault, the first of: blank, duplicate (an earlier turn has its role and text)
    and truncated (its last character is none of ``.!?``). Blank and duplicate turns are deleted.

    Each conversation gives one or more rows, which follow each other in one partition: ``edits`` (K kept,
    R role changed, D deleted, I inserted), and the repaired turns' ``roles`` and ``texts``. Its last row,
    with ``whole`` set, also has the numbers of its faults as they were, of missing turn numbers
    (``gaps``) and of neighbours whose roles may not follow each other (``illegal``), and the ``cost``.

    Null roles and texts count as one space, rows without a turn number come first, and those of equal
    numbers are taken in order of role and text. Rows without ``conv_id`` are left out. A task holds
    the turns of a conversation that are not decided yet.
    """
    rows = rows.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("said", F.xxhash64("role", "text")).withColumn("at", F.coalesce("turn", F.lit(-(1 << 63))))
    # Marks say which later turn numbers repeat something; they travel without the text.
    narrow = rows.select("conv_id", "said", "at")
    first = narrow.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.max("at").alias("last")).filter("first < last")
    marks = narrow.join(first, ["conv_id", "said"]).filter("at > first").select("conv_id", "said", "at").distinct()
    everything = rows.unionByName(marks, allowMissingColumns=True).withColumn("stretch", F.floor(F.col("at") / STRETCH))
    order = ["conv_id", "stretch", "at", F.col("text").isNotNull(), "role", "text"]
    pieces = everything.repartition("conv_id", "stretch").sortWithinPartitions(*order).mapInArrow(_pieces, _PIECE_DDL)
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "at", "piece").mapInArrow(_joined, _REPAIRED_DDL)

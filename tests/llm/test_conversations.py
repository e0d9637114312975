"""Repairs against a search that keeps every way as a whole string."""

import random

import pytest

from pagecast.llm import conversations
from pagecast.llm.queries import conversation_digests


def cheapest(kinds: list[str]) -> tuple[int, str]:
    """Cost and edits of the best repair; a kind is a role's initial, upper case if truncated, or x."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def put(ways, state, way):
        ways[state] = min(ways.get(state, way), way)

    def with_inserted(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                put(ways, follows[state][-1], (cost + 2, edits + "I"))
        return ways

    ways = {"": (0, "")}
    for kind in kinds:
        found: dict = {}
        for state, (cost, edits) in with_inserted(dict(ways)).items():
            put(found, state, (cost + 3, edits + "D"))
            if kind != "x":
                put(found, follows[state][-1], (cost + 2 + kind.isupper(), edits + "R"))
                if kind.lower() in follows[state]:
                    put(found, kind.lower(), (cost + kind.isupper(), edits + "K"))
        ways = found
    ways = with_inserted(ways)
    return min(ways[s] for s in ("", "a") if s in ways)


@pytest.mark.parametrize("seed", range(4))
def test_search(seed):
    rng = random.Random(seed)
    for _ in range(300):
        kinds = [rng.choice("suaoUAxu" if seed else "ou") for _ in range(rng.randint(0, 30))]
        turn_by_turn, by_stretch = conversations.Search(), conversations.Search()
        given = ""
        for kind in kinds:
            turn_by_turn.step(conversations.turn_ways(kind))
            given += turn_by_turn.final()
        for k in range(0, len(kinds), 7):
            by_stretch.step(conversations.stretch_ways("".join(kinds[k : k + 7])))
        for search in (turn_by_turn, by_stretch):
            search.step(conversations._ENDING)
        cost, rest = min(turn_by_turn.ways().values())
        assert (cost, given + rest) == min(by_stretch.ways().values()) == cheapest(kinds)


def test_decided_edits_leave_memory():
    search, most = conversations.Search(), 0
    for _ in range(5_000):
        for kind in "ua":
            search.step(conversations.turn_ways(kind))
        search.final()
        most = max(most, max(len(edits) for _, edits in search.ways().values()))
    assert most < 10


@pytest.mark.parametrize("rows", [2, 100_000])
def test_repaired_turns(spark, monkeypatch, rows):
    # Made-up chat turns.
    monkeypatch.setattr(conversations, "SEARCHED_ROWS", rows)
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi."), (1, 6, "user", "Why"), (1, 7, "assistant", " \n"),
        (2, 3, "tool", "x."), (2, None, None, None), (3, None, "user", "a."), (3, None, "user", "a."), (4, 1, "user", ""), (None, 1, "user", "lost."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, edits string")
    repaired = conversations.repair_conversations(table)
    found: dict = {}
    for r in repaired.collect():
        found.setdefault(r.conv_id, []).extend(zip(r.roles, r.texts))
    assert found[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    assert found[2] == [] and found[4] == []
    assert found[3] == [("user", "a."), ("assistant", "")]
    digests = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in conversation_digests(repaired).collect()}
    assert digests == {1: (2, 1, 1, 1, 1, 9, "KKKDDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 1, 0, 1, 5, "KDI"), 4: (0, 1, 0, 0, 0, 3, "D")}
    assert conversation_digests(conversations.repair_conversations(table.limit(0))).count() == 0

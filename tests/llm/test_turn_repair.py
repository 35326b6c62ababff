"""Conversation repair against a plain search of all edits; all turns are made up for the test."""

import itertools
import random
import re
from functools import lru_cache

import pytest

from emporium.llm import turn_repair
from emporium.llm.turn_repair import plan_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(codes, most_inserts=3):
    """Every way to edit a short conversation, by trying all of them."""
    found = []
    for inserts in range(most_inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(codes) + 1), inserts):
            for edits in itertools.product("KRD", repeat=len(codes)):
                if any(c == "x" and e != "D" for c, e in zip(codes, edits)):
                    continue
                audit = "".join("I" * places.count(i) + (edits[i] if i < len(codes) else "") for i in range(len(codes) + 1))
                cost = 2 * inserts + sum({"K": 0, "R": 2, "D": 3}[e] + (e != "D" and c.isupper()) for c, e in zip(codes, edits))
                kept = [c.lower() for c in codes]
                open_roles = []
                at = 0
                for e in audit:
                    if e == "I":
                        open_roles.append("ua")
                        continue
                    if e != "D":
                        open_roles.append(kept[at] if e == "K" else "ua")
                    at += 1
                if any(SOUND.fullmatch("".join(roles)) for roles in itertools.product(*open_roles)):
                    found.append((cost, audit))
    return min(found)


def test_short_conversations_against_all_edits():
    for n in range(4):
        for codes in itertools.product("suaoUx", repeat=n):
            assert plan_edits("".join(codes)) == all_repairs(codes), codes


def one_way(codes):
    """Cheapest and first edits by a plain recursion from the front."""
    move = {0: 2, 1: 2, 2: 3, 3: 2}
    role = {"s": 1, "u": 2, "a": 3}

    @lru_cache(None)
    def rest(i, after, inserted):
        ways = [(0, "")] if i == len(codes) and after in (0, 3) else []
        if inserted < 3:
            cost, audit = rest(i, move[after], inserted + 1)
            ways.append((cost + 2, "I" + audit))
        if i < len(codes):
            cost, audit = rest(i + 1, after, 0)
            ways.append((cost + 3, "D" + audit))
            if codes[i] != "x":
                extra = codes[i].isupper()
                cost, audit = rest(i + 1, move[after], 0)
                ways.append((cost + 2 + extra, "R" + audit))
                own = role.get(codes[i].lower())
                if own == move[after] or (own == 1 and after == 0):
                    cost, audit = rest(i + 1, own, 0)
                    ways.append((cost + extra, "K" + audit))
        return min(ways, default=(10**9, ""))

    return rest(0, 0, 0)


@pytest.mark.parametrize("stretch", [1000, 7, 1])
def test_long_conversations_against_a_search_from_the_front(monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    draw = random.Random(1)
    for n in list(range(4, 30)) * 8:
        codes = "".join(draw.choice("uauauauasoUAx") for _ in range(n))
        assert plan_edits(codes) == one_way(codes), codes


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, None, None, "No role."), (2, 5, "assistant", "cut off"),
        (3, 1, "user", None), (3, 2, "tool", " \n"),
        (None, 1, "user", "Who?"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, N string")
    repairs, turns = repair_conversations(table)
    assert {r[0]: tuple(r[1:]) for r in repairs.collect()} == {
        1: (1, 0, 1, 0, 1, 3, "KKKD"), 2: (0, 0, 0, 1, 1, 3, "RK"), 3: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert sorted(map(tuple, turns.collect()), key=str) == sorted([
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hi?"), (1, 3, "K", "assistant", "Hello."),
        (2, 1, "R", "user", "No role."), (2, 2, "K", "assistant", "cut off"),
        (None, 1, "K", "user", "Who?"), (None, 2, "I", "assistant", ""),
    ], key=str)
    repairs, turns = repair_conversations(table.limit(0))
    assert repairs.count() == turns.count() == 0

"""Repair of made-up conversations against a search through all edit lists."""

import heapq
import itertools
import random
import re

from peerstats.llm import repair, shortest_paths

SCHEMA = "conv_id long, turn long, role string, text string, cost string, part int"


def cheapest(turns):
    """Uniform-cost search over all edit lists; of equal costs the least list comes first."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(roles) > len(turns) + 2:
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if turn != "-":
                more = 3 * turn.isupper()
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, edits + "R", at + 1, roles + role))


def test_edits_equal_an_exhaustive_search():
    for n in range(4):
        for turns in itertools.product("suaxSUAX-", repeat=n):
            assert shortest_paths.cheapest_edits("".join(turns)) == cheapest("".join(turns)), turns


def by_states(turns):
    """Least (cost, edits) by dynamic programming over the whole conversation, from its end."""
    best = {0: (0, ""), 1: (6, "II"), 2: (3, "I"), 3: (0, "")}
    for turn in reversed(turns):
        after, best = best, {}
        ways = {
            s: min((c + after[t][0], e + after[t][1]) for e, c, passed, t in shortest_paths.edits_of(turn, s) if passed) for s in range(4)
        }
        for s in range(4):
            options, state, inserted = [ways[s]], s, 0
            for inserted in (1, 2, 3):
                state = shortest_paths.FOLLOWING[state]
                options.append((3 * inserted + ways[state][0], "I" * inserted + ways[state][1]))
            best[s] = min(options)
    return best[0]


def test_edits_of_long_conversations():
    draw = random.Random(2)
    for n in [7, 8, 9, 15, 16, 17, 40, 333] * 6:
        turns = "".join(draw.choices("suaxSUA-", [1, 6, 6, 1, 1, 2, 2, 2], k=n))
        assert shortest_paths.cheapest_edits(turns) == by_states(turns)
    cost, edits = shortest_paths.cheapest_edits("ua" * 20_000)
    assert (cost, edits) == (0, "K" * 40_000)


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(4)
    audits = repair.audit_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    after = {}
    for r in sorted(repair.repaired_turns(turns, audits).collect(), key=lambda r: (r["conv_id"], r["position"])):
        assert r["position"] == len(after.setdefault(r["conv_id"], []))
        after[r["conv_id"]].append((r["role"], r["text"]))
    return found, after


def test_repair_of_made_up_conversations(spark):
    # Chat turns invented for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),  # in order
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 5, "assistant", "An unfinished"),
        (3, 1, "assistant", "Hello."), (3, 2, "user", " \t\x0b"),
        (4, None, "user", "A?"), (4, None, "user", "B?"), (4, 3, "tool", "C."),
        (5, 0, None, None), (None, 0, "user", "lost."),
        (6, 0, "system", "Only this."), (6, 0, "system", "Only this."),
        (7, 1, "user", "one."), (7, 0, "user", "zero "),
    ]
    found, after = repaired(spark, rows)
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 0, 7, "IKD"),
        4: (0, 0, 0, 0, 2, 6, "KIKR"),
        5: (0, 1, 0, 0, 0, 4, "D"),
        6: (0, 0, 1, 0, 1, 8, "DD"),
        7: (0, 0, 0, 1, 1, 6, "KR"),
    }
    after[4].sort()  # turns with the same number and role are in a fixed order, but not by text
    assert after == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")],
        2: [("user", "Hi!"), ("assistant", "An unfinished")],
        3: [("user", ""), ("assistant", "Hello.")],
        4: [("assistant", ""), ("assistant", "C."), ("user", "A?"), ("user", "B?")],
        7: [("user", "zero "), ("assistant", "one.")],
    }
    assert repaired(spark, []) == ({}, {})


def test_repaired_conversations_fit_the_format(spark):
    draw = random.Random(8)
    texts = ["Yes.", "No!", "cut", "", "why?", "  "]
    rows = [(i, t, draw.choice(["system", "user", "assistant", "user", "assistant", "bot"]), draw.choice(texts) + "." * (t % 2 * 3))
            for i in range(300) for t in range(draw.randint(1, 30))]
    found, after = repaired(spark, rows)
    assert len(found) == 300
    for i, row in found.items():
        roles = [r for r, _ in after.get(i, [])]
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in roles))
        assert len(roles) == len(row[-1]) - row[-1].count("D")

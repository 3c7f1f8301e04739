"""Cheapest edits that give a conversation the roles a chat format allows.

The allowed roles are an optional ``system`` turn and then pairs of ``user`` and
``assistant``, or nothing.  Turns and format states form a lattice whose arcs are
edits with whole-number costs.  Cheapest paths through it are found by auction: a
path grows from its origin along the arc that the prices of the nodes favour, and
shrinks, raising the price of its last node, where no arc is worth that price.  A
price never exceeds the true cost from its node to the end, and equals it at the
origin once the path arrives.  An edit is on a cheapest path if its arc is tight:
it costs the difference between the prices at its ends.  Following tight arcs by the
least letter gives the first of all cheapest edit lists.

A long conversation is solved in stretches, from the last to the first, whose prices
at the start are those at the end of the stretch before.  So the work grows in
proportion to the number of turns.
"""

from __future__ import annotations

from functools import lru_cache

#: Format states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn leads to from each state, and that turn's letter.
FOLLOWING = (USER, USER, ASSISTANT, USER)
EXPECTED = "uuau"
KEEP, REROLE, DELETE, INSERT = "KRDI"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST = 0, 3, 4, 3
#: What it costs to leave a truncated turn in.
TRUNCATED_COST = 3
#: Cost from each state to the end when no turn is left: the missing turns are inserted.
LAST_PRICES = (0, 2 * INSERT_COST, INSERT_COST, 0)
STRETCH = 8
#: Conversations of so many turns at most are remembered by their letters.
REMEMBERED_TURNS = 16

#: A turn is given by one letter: the initial of its role or ``x`` for other roles, in
#: upper case if it is truncated, or this sign if it must go.
MUST_GO = "-"


def edits_of(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """``(edit, cost, turns passed, next state)`` of every edit possible before ``turn``, by letter."""
    found = [(DELETE, DELETE_COST, 1, state), (INSERT, INSERT_COST, 0, FOLLOWING[state])]
    if turn == MUST_GO:
        return found
    role, left_in = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
    if role == EXPECTED[state]:
        return [*found, (KEEP, KEEP_COST + left_in, 1, FOLLOWING[state])]
    if role == "s" and state == START:
        found.append((KEEP, KEEP_COST + left_in, 1, SYSTEM))
    return [*found, (REROLE, REROLE_COST + left_in, 1, FOLLOWING[state])]


class Stretch:
    """Prices of the nodes (turn, state) of successive turns, given the true costs at their end."""

    def __init__(self, turns: str, last_prices: tuple[int, ...]):
        self.turns = turns
        self.prices = [[min(last_prices)] * 4 for _ in turns] + [list(last_prices)]

    def cost(self, at: int, state: int) -> int:
        """The true cost from a node, found by an auction that starts there."""
        path = [(at, state)]
        while path[-1][0] < len(self.turns):
            at, state = path[-1]
            worth, nearest = min(
                (cost + self.prices[at + passed][after], (at + passed, after)) for _, cost, passed, after in edits_of(self.turns[at], state)
            )
            if self.prices[at][state] < worth:
                self.prices[at][state] = worth
                if len(path) > 1:
                    path.pop()
            else:
                path.append(nearest)
        return self.prices[path[0][0]][path[0][1]]

    def trace(self, state: int) -> tuple[str, int]:
        """The first of the cheapest edit lists from ``state``, and the state at the end."""
        at, edits = 0, []
        while at < len(self.turns):
            price = self.cost(at, state)
            for edit, cost, passed, after in edits_of(self.turns[at], state):
                if cost + self.cost(at + passed, after) == price:
                    break
            edits.append(edit)
            at, state = at + passed, after
        return "".join(edits), state


def _cheapest_edits(turns: str) -> tuple[int, str]:
    prices, ahead = LAST_PRICES, []
    for at in reversed(range(0, len(turns), STRETCH)):
        ahead.append(prices)
        stretch = Stretch(turns[at : at + STRETCH], prices)
        prices = tuple(stretch.cost(0, state) for state in range(4))
    state, edits = START, []
    for at in range(0, len(turns), STRETCH):
        found, state = Stretch(turns[at : at + STRETCH], ahead.pop()).trace(state)
        edits.append(found)
    edits.append(INSERT * (LAST_PRICES[state] // INSERT_COST))
    return prices[START], "".join(edits)


_remembered = lru_cache(maxsize=1 << 16)(_cheapest_edits)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of edits that make ``turns`` fit the format, and the edits' letters, ties to the least in ASCII."""
    return (_remembered if len(turns) <= REMEMBERED_TURNS else _cheapest_edits)(turns)

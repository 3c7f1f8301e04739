"""A bit-level language model of texts: hashed-context predictors mixed by gated weights.

A text is coded byte by byte and each byte bit by bit.  Several predictors count,
for the bytes before it hashed into a table, how often the next bit was 0 and 1.
The contexts run on across blanks, so the first letters of a word depend on the
words before it.  The predictors' log-odds are combined by a weight vector that a
gate picks by how often the longer contexts have been seen.  The weights are
learned online, by a gradient step per block of bytes; while texts train them,
their own bytes are taken out of the counts.  A further table, filled in the same
pass, corrects probabilities that turn out too high or too low after the bits
already seen in the byte.

A byte's probability depends on the bytes in reach of the longest context and on
nothing else.  So texts are reduced to their different runs of bytes, with the number
of times each occurs, before anything is counted, learned or scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Bytes of context per predictor, and the most slots (as a power of two) that its table needs or may take in memory.
ORDERS = (1, 2, 3, 4, 6)
MAX_TABLE_BITS = (16, 18, 20, 22, 22)
REACH = max(ORDERS)
#: Bytes worked on at once, runs sorted at once, runs counted, merged or scored at once, runs per step of the weights, and (as a power of two) runs whose scores a worker remembers.
BLOCK = 1 << 19
SORTED_RUNS = 1 << 21
COUNTED_RUNS = 1 << 17
MERGED_RUNS = 1 << 16
SCORED_RUNS = 1 << 16
STEP_RUNS = 4096
REMEMBERED_BITS = 22
#: Slots whose log-odds are worked out at once.
SLOTS = 1 << 16
GATES = 16
BUCKETS = 33
PRIOR = 0.4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)
#: Equals no run, as no text has such bytes.
_NO_RUN = ~np.uint64(0)


@dataclass
class Mixer:
    """What training learns.

    Weights by gate, how often a bit was 0 and 1 by the byte's bits so far and the
    mixed log-odds, and the weights' mean squared slopes, which set their step.
    """

    weights: np.ndarray
    hits: np.ndarray
    squares: np.ndarray


class Tables:
    """Log-odds per slot of each table.

    In the two tables that the gates look at, each value stands beside the level of
    how well it is founded, so that one look into memory finds both.
    """

    def __init__(self, counts: list[np.ndarray]):
        """Takes each table out of ``counts`` once it is read, to save memory."""
        self.odds = []
        for left in range(len(counts), 0, -1):
            table = counts.pop(0)
            odds = np.empty((len(table), 2) if left in (1, 3) else len(table), dtype=np.float32)
            for at in range(0, len(table), SLOTS):
                some, out = table[at : at + SLOTS], odds[at : at + SLOTS]
                if odds.ndim == 1:
                    out[:] = _log_odds(some)
                else:
                    out[:, 0], out[:, 1] = _log_odds(some), _level(some)
            self.odds.append(odds)
            del table, some

    def look_up(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The log-odds in the predictors' slots, and the gates that they open."""
        found = [table.take(slot, axis=0) for table, slot in zip(self.odds, slots)]
        gates = 4 * found[-1][:, 1] + found[-3][:, 1]
        return [x if x.ndim == 1 else x[:, 0] for x in found], gates.astype(np.int64)


class Model:
    """Tables, weights and corrections, with the scores of runs seen before."""

    def __init__(self, counts: list[np.ndarray], mixer: Mixer):
        self.tables = Tables([*counts])
        self.weights = mixer.weights.astype(np.float32)
        self.corrections = (mixer.hits[:, :, 1] / mixer.hits.sum(axis=2)).astype(np.float32)

    @cached_property
    def memory(self) -> np.ndarray:
        """Runs by place, each beside its score; made where it is first used, so that a model is sent without it."""
        return np.full((1 << REMEMBERED_BITS, 2), _NO_RUN)


def table_bits(n_words: int) -> list[int]:
    """The size of each predictor's table, as a power of two, for a corpus of so many different words."""
    wanted = max(16, (32 * n_words).bit_length())
    return [min(wanted, most) for most in MAX_TABLE_BITS]


def empty_counts(bits: list[int], dtype: type = np.uint32) -> list[np.ndarray]:
    """A table of zeros and ones seen for each predictor."""
    return [np.zeros((1 << b, 2), dtype=dtype) for b in bits]


def _runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of the texts' bytes: each with the bytes in reach before it, and the number of its text.

    A run has its last byte lowest and the byte before that one highest, so that
    sorted runs with a context in common are neighbours.
    """
    parts, owners, held = [], [], 0
    for number, text in enumerate(texts):
        text = bytes(REACH) + text
        for at in range(0, len(text) - REACH, BLOCK):
            parts.append(text[at : at + BLOCK + REACH])
            owners.append(number)
            held += len(parts[-1])
            if held >= BLOCK:
                yield _joined(parts, owners)
                parts, owners, held = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    # Eight bytes from each place on, the first one lowest: those in reach, the run's last byte, and one too many.
    runs = np.ndarray(len(joined) - REACH, "<u8", joined + bytes(1), strides=(1,)).astype(np.uint64)
    runs <<= np.uint64(8 * (8 - REACH))
    runs >>= np.uint64(8 * (7 - REACH))
    runs |= np.frombuffer(joined, dtype=np.uint8)[REACH:]
    own = np.ones(len(runs), dtype=bool)
    own[np.cumsum(lengths)[:-1, None] - np.arange(1, REACH + 1)] = False
    return runs[own], np.repeat(owners, lengths - REACH)


def _hashed(context: np.ndarray, order: int) -> np.ndarray:
    return (context + np.uint64(order)) * _MIX


def _slots(hashed: np.ndarray, salt: np.ndarray, size: int) -> np.ndarray:
    return ((hashed ^ salt) * _MIX >> np.uint64(64 - size)).view(np.int64)


def _contexts(runs: np.ndarray) -> list[np.ndarray]:
    return [_hashed(runs >> np.uint64(8 * (REACH + 1 - order)), order) for order in ORDERS]


def _next_bit(runs: np.ndarray, contexts: list[np.ndarray], sizes: list[int], shift: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The last byte's bits before the one at ``shift`` (with a leading 1), and the predictors' slots for that one."""
    so_far = (runs & np.uint64(255) | np.uint64(256)) >> np.uint64(shift + 1)
    salt = so_far * _STEP
    return so_far.view(np.int64), [_slots(c, salt, b) for c, b in zip(contexts, sizes)]


def _sizes(tables: list[np.ndarray]) -> list[int]:
    return [len(x).bit_length() - 1 for x in tables]


def _starts(runs: np.ndarray) -> np.ndarray:
    """Where each different run begins in sorted ``runs``."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(runs), 1), bool), runs[1:] != runs[:-1])))


def _summed(times: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``times`` from each start to the next."""
    until = np.concatenate((np.zeros(1, np.int64), np.cumsum(times, dtype=np.int64)))
    return np.diff(until[starts], append=until[-1]).astype(times.dtype)


def distinct_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ``texts``, sorted, and how often each occurs."""
    parts, held = [], []

    def sort() -> None:
        runs = np.concatenate(held)
        held.clear()
        runs.sort()
        starts = _starts(runs)
        parts.append((runs[starts], np.diff(starts, append=len(runs)).astype(np.uint32)))

    for runs, _ in _runs(texts):
        held.append(runs)
        if sum(map(len, held)) >= SORTED_RUNS:
            sort()
    if held:
        sort()
    return merged_runs(parts)


def merged_runs(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several results of ``distinct_runs`` as one.

    They are merged range by range, so that little more memory is taken than for the parts and the result.
    """
    if len(parts) == 1:
        return parts[0]
    most = sum(len(runs) for runs, _ in parts)
    merged, sums, n = np.empty(most, np.uint64), np.empty(most, np.uint32), 0
    borders = max((runs for runs, _ in parts), key=len, default=merged)[MERGED_RUNS::MERGED_RUNS]
    cuts = [[0, *np.searchsorted(runs, borders), len(runs)] for runs, _ in parts]
    for i in range(len(borders) + 1 if parts else 0):
        runs, times = (np.concatenate([part[k][cut[i] : cut[i + 1]] for part, cut in zip(parts, cuts)]) for k in (0, 1))
        order = np.argsort(runs, kind="stable")  # quick, as it merges sorted parts
        runs, times = runs[order], times[order]
        starts = _starts(runs)
        until = n + len(starts)
        merged[n:until], sums[n:until], n = runs[starts], _summed(times, starts), until
    merged.resize(n, refcheck=False)
    sums.resize(n, refcheck=False)
    return merged, sums


def add_counts(counts: list[np.ndarray], runs: np.ndarray, times: np.ndarray) -> None:
    """Count every bit of the last bytes of sorted ``runs``.

    Runs that agree in a predictor's context and in the byte's bits up to the counted
    one are added up before they are looked for in its table.
    """
    for at in range(0, len(runs), COUNTED_RUNS):
        keys, n, reach = runs[at : at + COUNTED_RUNS], times[at : at + COUNTED_RUNS], REACH
        for order, table in sorted(zip(ORDERS, counts), key=lambda x: -x[0]):
            if order < reach:
                keys = keys >> np.uint64(8 * (reach - order + 1)) << np.uint64(8) | keys & np.uint64(255)
                by_key = np.argsort(keys)
                keys, n, reach = keys[by_key], n[by_key], order
                starts = _starts(keys)
                keys, n = keys[starts], _summed(n, starts)
            _count_bits(table, order, keys, n)


def _count_bits(table: np.ndarray, order: int, keys: np.ndarray, times: np.ndarray) -> None:
    """Count the bits of the lowest bytes of sorted ``keys``, from the last bit to the first, after the bytes above."""
    size, flat = _sizes([table])[0], table.reshape(-1)
    for left in range(8, 0, -1):
        so_far = (keys & np.uint64((1 << left) - 1) | np.uint64(1 << left)) >> np.uint64(1)
        slot = _slots(_hashed(keys >> np.uint64(left), order), so_far * _STEP, size)
        np.add.at(flat, slot * 2 + (keys & np.uint64(1)).view(np.int64), times.astype(table.dtype))
        keys = keys >> np.uint64(1)
        starts = _starts(keys)
        keys, times = keys[starts], _summed(times, starts)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    odds = (counts[..., 1] + np.float32(PRIOR)).astype(np.float32, copy=False)
    odds /= counts[..., 0] + np.float32(PRIOR)
    return np.log(odds, out=odds)


def _level(counts: np.ndarray) -> np.ndarray:
    total = counts[..., 0] + counts[..., 1]
    return (total > 0.5).astype(np.uint8) + (total > 3.5) + (total > 30.5)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _bucket(odds: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(odds, -8, 8) * 2).astype(np.int64) + BUCKETS // 2


def untrained() -> Mixer:
    start = _squash((np.arange(BUCKETS) - BUCKETS // 2) / 2)
    hits = np.stack([np.tile(1 - start, (256, 1)), np.tile(start, (256, 1))], axis=2) * 20
    return Mixer(np.full((GATES, len(ORDERS)), 0.3), hits, np.full((GATES, len(ORDERS)), 1e-4))


def train(mixer: Mixer, counts: list[np.ndarray], runs: np.ndarray, times: np.ndarray, rate: float = 0.02) -> None:
    """Improve the mixer on all ``runs``, which the counts hold, as if they didn't hold them."""
    sizes = _sizes(counts)
    others = empty_counts(sizes, np.float32)
    add_counts(others, runs, times)
    for table, rest in zip(counts, others):
        np.subtract(table, rest, out=rest)
        np.maximum(rest, 0, out=rest)
    del rest
    tables = Tables(others)
    order = np.random.default_rng(len(runs)).permutation(len(runs))
    for at in range(0, len(runs), STEP_RUNS):
        block = np.sort(order[at : at + STEP_RUNS])  # runs with contexts in common, which are neighbours, together
        weight = times[block].astype(float)
        drawn = runs[block]
        contexts = _contexts(drawn)
        for shift in range(7, -1, -1):
            so_far, slots = _next_bit(drawn, contexts, sizes, shift)
            bit = (drawn >> np.uint64(shift) & np.uint64(1)).view(np.int64)
            _step(mixer, so_far, bit, *tables.look_up(slots), weight, rate)


def _step(
    mixer: Mixer, so_far: np.ndarray, bit: np.ndarray, odds: list[np.ndarray], gate: np.ndarray, weight: np.ndarray, rate: float
) -> None:
    mixed = sum(weights.take(gate) * x for weights, x in zip(mixer.weights.T.copy(), odds))
    error = (bit - _squash(mixed)) * weight
    total = np.maximum(np.bincount(gate, weights=weight, minlength=GATES), 1)
    slopes = np.stack([np.bincount(gate, weights=error * x, minlength=GATES) / total for x in odds], axis=1)
    mixer.squares[:] = 0.99 * mixer.squares + 0.01 * slopes**2
    mixer.weights += rate * slopes / np.sqrt(mixer.squares + 1e-8)
    place = (so_far * BUCKETS + _bucket(mixed)) * 2 + bit
    mixer.hits += np.bincount(place, weights=weight, minlength=mixer.hits.size).reshape(mixer.hits.shape)


def log10_probabilities(model: Model, texts: list[bytes]) -> np.ndarray:
    """log10 of each text's probability, byte after byte."""
    total = np.zeros(len(texts))
    for runs, owner in _runs(texts):
        total += np.bincount(owner, weights=_scores(model, runs), minlength=len(texts))
    return total


def _scores(model: Model, runs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last byte after the others.

    Each run has one place in the model's memory, where the last run that was
    scored there stays with its score.
    """
    place = (runs * _MIX >> np.uint64(64 - REMEMBERED_BITS)).view(np.int64)
    remembered = model.memory.take(place, axis=0)
    scores = remembered[:, 1].view(np.float64)
    new = np.flatnonzero(remembered[:, 0] != runs)
    if len(new):
        different, which = np.unique(runs[new], return_inverse=True)
        found = np.empty(len(different))
        for at in range(0, len(different), SCORED_RUNS):
            found[at : at + SCORED_RUNS] = _last_bytes(model, different[at : at + SCORED_RUNS]).astype(np.float32)
        scores[new] = found[which]
        place = (different * _MIX >> np.uint64(64 - REMEMBERED_BITS)).view(np.int64)
        model.memory[place, 0], model.memory[place, 1] = different, found.view(np.uint64)
    return scores


def _last_bytes(model: Model, runs: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last bytes of sorted ``runs``.

    Runs that agree up to a bit have the same probability of a 1 there, which is worked out once.
    """
    product = np.ones(len(runs))
    tables = model.tables
    sizes = _sizes(tables.odds)
    for shift in range(7, -1, -1):
        begun = runs >> np.uint64(shift + 1)
        new = np.concatenate((np.ones(1, bool), begun[1:] != begun[:-1]))
        so_far, slots = _next_bit(runs[new], _contexts(runs[new]), sizes, shift)
        odds, gate = tables.look_up(slots)
        mixed = np.zeros(len(gate), dtype=np.float32)
        for weights, x in zip(model.weights.T.copy(), odds):
            mixed += weights.take(gate) * x
        one = 0.5 * _squash(mixed) + 0.5 * model.corrections[so_far, _bucket(mixed)]
        one = np.clip(one, 1e-6, 1 - 1e-6)[np.cumsum(new) - 1]
        product *= np.where(runs >> np.uint64(shift) & np.uint64(1), one, 1 - one)
    return np.log10(product)

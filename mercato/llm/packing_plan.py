"""How many pieces of each length go together: bin packing over a length histogram.

The configuration linear program has a variable for each way to fill one sequence and a
constraint for each length, that all its pieces are placed. Multiplicative weights solve it:
lengths that are still poorly covered weigh more, and a knapsack dynamic program prices the
configuration that covers most weight. The solution is rounded down, and what is left is
packed by filling up, largest piece first, as exactly as the remaining pieces allow.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


#: How strongly a length's coverage lowers its weight.
RATE = 0.01


def price(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> Counter:
    """The configuration of most weight that fits: an unbounded knapsack."""
    order = np.argsort(lengths)
    lengths, weights = lengths[order], weights[order]
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fits[room]
        values = best[room - lengths[:n]] + weights[:n]
        i = int(values.argmax())
        best[room], choice[room] = values[i], i
    found, room = Counter(), capacity
    while choice[room] >= 0:
        length = int(lengths[choice[room]])
        found[length] += 1
        room -= length
    return found


def solve(counts: dict[int, int], capacity: int, rounds: int) -> list[tuple[Counter, float]]:
    """Configurations and how often each is used in the fractional solution."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[n] for n in lengths], float)
    place = {int(n): i for i, n in enumerate(lengths)}
    covered = np.zeros(len(lengths))
    used: dict[frozenset, float] = {}
    for turn in range(rounds):
        weights = lengths * np.exp(-RATE * (covered - covered.min()))
        found = price(lengths, weights, capacity)
        # no configuration is taken more often than one of its lengths lasts
        step = min(need[place[n]] / k for n, k in found.items()) / (1 + turn / len(lengths))
        used[key] = used.get(key := frozenset(found.items()), 0.0) + step
        for n, k in found.items():
            covered[place[n]] += k * step / need[place[n]]
    scale = 1 / max(covered.mean(), 1e-12)
    return sorted(((Counter(dict(c)), x * scale) for c, x in used.items()), key=lambda p: -p[1])


def fill(left: dict[int, int], room: int) -> Counter:
    """Pieces of `left` whose total comes closest to `room` from below, larger ones preferred."""
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(n for n, k in left.items() if k and n <= room):
        many, part = min(left[length], room // length), 1
        while many > 0:
            part = min(part, many)
            steps.append((length, part, sums))
            sums |= (sums << (length * part)) & mask
            many, part = many - part, part * 2
    total, found = sums.bit_length() - 1, Counter()
    for length, part, before in reversed(steps):
        size = length * part
        if total >= size and before >> (total - size) & 1:
            found[length] += part
            total -= size
    return found


def round_down(counts: dict[int, int], capacity: int, solution: list[tuple[Counter, float]]) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of the solution's configurations, and what they leave filled up."""
    left = dict(counts)
    out: list[tuple[dict[int, int], int]] = []

    def take(found: Counter, times: int) -> None:
        if times > 0:
            out.append((dict(found), times))
            for n, k in found.items():
                left[n] -= k * times

    for found, times in solution:
        take(found, min([int(times), *(left[n] // k for n, k in found.items())]))
    while left := {n: k for n, k in left.items() if k}:
        largest = max(left)
        found = fill(left | {largest: left[largest] - 1}, capacity - largest)
        found[largest] += 1
        take(found, min(left[n] // k for n, k in found.items()))
    return out


def plan(counts: dict[int, int], capacity: int, rounds: int = 1000) -> list[tuple[dict[int, int], int]]:
    """Configurations (pieces by length) and how many sequences take each; all pieces placed.

    Of the whole solution and its better half, the configurations that leave no room, the one
    that rounds to fewer sequences counts.
    """
    counts = {n: k for n, k in counts.items() if k > 0}
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError("a length is not between 1 and the capacity")
    if not counts:
        return []
    solution = solve(counts, capacity, rounds)
    full = [(c, x) for c, x in solution if sum(n * k for n, k in c.items()) == capacity]
    return min((round_down(counts, capacity, s) for s in (solution, full)), key=lambda p: sum(times for _, times in p))

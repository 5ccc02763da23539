"""A grouping genetic algorithm for bin packing, on one island's items."""

from __future__ import annotations

import numpy as np

Bins = list[list[int]]


class _Open:
    """Bins by their free space; finds the tightest fit in constant time."""

    def __init__(self, capacity: int, bins: Bins, used: list[int]):
        self.capacity, self.bins = capacity, bins
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit i: some bin has i free
        for number, size in enumerate(used):
            self._add(number, capacity - size)

    def _add(self, number: int, space: int) -> None:
        self.by_space[space].append(number)
        self.spaces |= 1 << space

    def put(self, item: int, size: int) -> None:
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self.by_space[space].pop()
            if not self.by_space[space]:
                self.spaces ^= 1 << space
            self.bins[number].append(item)
        else:
            space, number = self.capacity, len(self.bins)
            self.bins.append([item])
        self._add(number, space - size)


def best_fit(sizes: list[int], capacity: int, bins: Bins, items: list[int]) -> Bins:
    """Add ``items`` to ``bins``, largest first, each where it leaves the least space."""
    open_ = _Open(capacity, bins, [sum(sizes[i] for i in b) for b in bins])
    for item in sorted(items, key=lambda i: -sizes[i]):
        open_.put(item, sizes[item])
    return bins


def fitness(sizes: list[int], capacity: int, bins: Bins) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones among them."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(sizes: list[int], capacity: int, parent: Bins, injected: Bins) -> Bins:
    """Put whole bins into a packing; what they displace goes where it fits best."""
    taken, child, displaced = set(), [], []
    for group in injected:
        if taken.isdisjoint(group):
            taken.update(group)
            child.append(list(group))
    for group in parent:
        rest = [i for i in group if i not in taken]
        if len(rest) == len(group):
            child.append(list(group))
        else:
            displaced += rest
    return best_fit(sizes, capacity, child, displaced)


def from_patterns(sizes: list[int], patterns: list[list[int]]) -> Bins:
    """Bins of this island's items with the sizes that bins of other islands have."""
    left: dict[int, list[int]] = {}
    for item, size in enumerate(sizes):
        left.setdefault(size, []).append(item)
    found = []
    for pattern in patterns:
        if all(len(left.get(size, ())) >= pattern.count(size) for size in set(pattern)):
            found.append([left[size].pop() for size in pattern])
    return found


def evolve(
    sizes: list[int],
    capacity: int,
    best: Bins | None,
    patterns: list[list[int]],
    seed: int,
    generations: int = 8,
    population: int = 4,
) -> Bins:
    """Improve a packing, or find a first one, with the help of other islands' bins.

    Stops as soon as no packing can have fewer bins.
    """
    random = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    everyone = list(range(len(sizes)))
    people = [best or best_fit(sizes, capacity, [], everyone)]
    if len(people[0]) > least:
        if patterns:
            people.append(crossover(sizes, capacity, people[0], from_patterns(sizes, patterns)))
        while len(people) < population:  # newcomers: random bins first, the rest by best fit
            some = random.permutation(len(sizes))[: len(sizes) // 4].tolist()
            start: Bins = []
            for item in some:
                if start and sum(sizes[i] for i in start[-1]) + sizes[item] <= capacity:
                    start[-1].append(item)
                else:
                    start.append([item])
            chosen = set(some)
            people.append(best_fit(sizes, capacity, start, [i for i in everyone if i not in chosen]))
    for _ in range(generations):
        people.sort(key=lambda bins: fitness(sizes, capacity, bins), reverse=True)
        if len(people[0]) <= least:
            break
        people = people[:population]
        for parent in list(people[: population // 2]):
            donor = people[random.integers(len(people))]
            full = sorted(donor, key=lambda b: -sum(sizes[i] for i in b))[: max(1, len(donor) // 2)]
            injected = [full[i] for i in random.permutation(len(full))[: max(1, len(full) // 3)]]
            people.append(crossover(sizes, capacity, parent, injected))
    return max(people, key=lambda bins: fitness(sizes, capacity, bins))

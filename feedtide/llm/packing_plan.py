"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program of Gilmore
and Gomory ("A linear programming approach to the cutting-stock problem", 1961) minimizes the
fractional number of configurations needed to cover the histogram. Its size depends on the
capacity, not on the corpus size.
"""

import bisect
import itertools
from collections import Counter
from collections.abc import Mapping

import numpy as np

from feedtide.llm.arrays import segment_ids

Configuration = tuple[int, ...]

_PRICING_ROUNDS = 30
_UPDATES_PER_ROUND = 40
_ROUNDING_PASSES = 4
# Step size of the multiplicative usage update, and the initial usage share of a new configuration.
_SHARPNESS = 4.0
_INITIAL_SHARE = 0.02
_MIN_USAGE = 1e-4


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to cover ``histogram`` exactly.

    Each pass rounds the solution of the LP relaxation, then re-solves for the remaining pieces.
    Any left after the final pass are packed with best-fit decreasing.
    """
    remaining, plan = +Counter(histogram), Counter()
    for _ in range(_ROUNDING_PASSES):
        if not remaining:
            break
        for configuration, usage in solve_relaxation(remaining, capacity).most_common():
            required = Counter(configuration)
            count = min(
                int(usage + 0.5),
                *(remaining[length] // n for length, n in required.items())
            )
            plan[configuration] += count
            remaining.subtract({length: n * count for length, n in required.items()})
        remaining = +remaining
    return _pack_best_fit_decreasing(+plan, remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Compute the fractional usage of each configuration with multiplicative weights.

    Each length has a dual price. A configuration's usage increases while the total price of its
    pieces exceeds its cost of one sequence, and decreases otherwise. A length's price rises while
    its demand is unmet. After each round of updates, a knapsack solve generates new configurations
    (column generation).
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(demand)
    price = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    usage_by_config = dict(_pack_best_fit_decreasing(Counter(), histogram, capacity))
    for _ in range(_PRICING_ROUNDS):
        for configuration in find_best_configurations(price, lengths):
            initial_usage = (
                _INITIAL_SHARE
                * min(histogram[n] for n in configuration)
                / len(configuration)
            )
            usage_by_config[configuration] = max(
                usage_by_config.get(configuration, 0), initial_usage
            )
        n_pieces = np.fromiter(map(len, usage_by_config), int)
        piece_lengths = np.fromiter(itertools.chain(*usage_by_config), int)
        config_ids = segment_ids(n_pieces)
        usage = np.fromiter(usage_by_config.values(), float)
        for _ in range(_UPDATES_PER_ROUND):
            surplus = np.bincount(config_ids, price[piece_lengths]) - 1
            usage *= np.exp(np.clip(_SHARPNESS * surplus, -1, 1))
            coverage = np.bincount(piece_lengths, usage[config_ids])[lengths]
            # All pieces in a configuration adjust its usage at once, so divide by the piece count.
            mean_config_size = (
                np.bincount(piece_lengths, (usage * n_pieces)[config_ids])[lengths]
                / coverage
            )
            correction = np.zeros_like(price)
            correction[lengths] = np.log(demand[lengths] / coverage) / mean_config_size
            correction = np.maximum(correction, -_SHARPNESS * price)
            price += correction / _SHARPNESS
            usage *= np.exp(
                np.clip(np.bincount(config_ids, correction[piece_lengths]), -1, 1)
            )
        usage_by_config = {
            config: weight
            for config, weight in zip(usage_by_config, usage.tolist())
            if weight > _MIN_USAGE
        }
    return Counter(usage_by_config)


def find_best_configurations(
    price: np.ndarray, lengths: np.ndarray
) -> list[Configuration]:
    """Return, for each of ``lengths``, the highest-value configuration that contains it.

    ``price`` has an entry for every length up to the capacity. A single dynamic programming pass
    solves the unbounded knapsack problem for every remaining capacity.
    """
    capacity = len(price) - 1
    best_value = np.zeros(capacity)
    best_config = [()] * capacity
    for free_space in range(lengths[0], capacity):
        feasible_lengths = lengths[
            np.searchsorted(lengths, free_space, "right") - 1 :: -1
        ]
        values = price[feasible_lengths] + best_value[free_space - feasible_lengths]
        best_length = int(feasible_lengths[values.argmax()])
        best_value[free_space], best_config[free_space] = values.max(), (
            best_length,
            *best_config[free_space - best_length],
        )
    return [
        _to_configuration(length, *best_config[capacity - length])
        for length in lengths.tolist()
    ]


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add each piece in ``histogram``, longest first, to the fullest sequence it fits or a new one."""
    bins = sorted(
        (capacity - sum(config), config, count) for config, count in plan.items()
    )
    bins.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, config, count = bins.pop(bisect.bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            remaining -= per_sequence * n_filled
            new_config = _to_configuration(*config, *[length] * per_sequence)
            bisect.insort(
                bins, (free_space - per_sequence * length, new_config, n_filled)
            )
            if count > n_filled:
                bisect.insort(bins, (free_space, config, count - n_filled))
    result = Counter()
    for _, config, count in bins:
        if config:
            result[config] += count
    return result


def _to_configuration(*lengths: int) -> Configuration:
    return tuple(sorted(lengths, reverse=True))

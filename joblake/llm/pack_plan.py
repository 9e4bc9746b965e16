"""Plan sequence packing from a histogram of chunk sizes (Krell et al., 2021).

Runtime depends on the number of size buckets (a few hundred), not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The chunk sizes packed into one sequence, in descending order.
Recipe = tuple[int, ...]


def plan_sequences(histogram: np.ndarray, max_depth: int) -> Counter[Recipe]:
    """Return repeat counts per recipe that provide exactly `histogram[size]` slots of each size.

    The last histogram index is the sequence capacity. Non-negative least squares (NNLS) estimates repeat counts for
    recipes that fill a sequence with at most `max_depth` chunks. The counts are rounded, and the remaining chunks
    are packed greedily with no depth limit.
    """
    capacity = len(histogram) - 1
    recipes = list(enumerate_exact_recipes(capacity, max_depth, capacity))
    slot_sizes = np.array(
        [recipe + (0,) * (max_depth - len(recipe)) for recipe in recipes]
    )
    # Weight residuals by size, since small leftover chunks are easy to pack later.
    repeats = solve_repeats(slot_sizes, histogram, np.arange(capacity + 1) / capacity)

    plan: Counter[Recipe] = Counter()
    remaining = histogram.tolist()
    for recipe_idx in sorted(np.flatnonzero(repeats), key=lambda idx: -repeats[idx]):
        size_counts = Counter(recipes[recipe_idx])
        n_sequences = min(
            round(repeats[recipe_idx]),
            *(
                remaining[size] // per_sequence
                for size, per_sequence in size_counts.items()
            ),
        )
        plan[recipes[recipe_idx]] = n_sequences
        for size, per_sequence in size_counts.items():
            remaining[size] -= n_sequences * per_sequence
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_recipes(
    capacity: int, max_depth: int, max_size: int
) -> Iterator[Recipe]:
    """Yield recipes that sum to `capacity` using at most `max_depth` sizes, each no larger than `max_size`."""
    if capacity == 0:
        yield ()
    elif max_depth:
        for size in range(min(capacity, max_size), (capacity - 1) // max_depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_recipes(
                    capacity - size, max_depth - 1, size
                )
            )


def solve_repeats(
    slot_sizes: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find x >= 0 minimizing |weights * (A x - histogram)|, where column j of A counts the sizes in `slot_sizes[j]`.

    Uses the Lawson-Hanson active-set method and materializes only the columns in use.
    """
    target = weights * histogram
    tolerance = 1e-9 * max(1.0, target.max())
    support = np.zeros(0, int)
    coefficients = np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(3 * len(slot_sizes)):
        neg_gradient = (weights * (target - coefficients @ columns))[slot_sizes].sum(
            axis=1
        )
        neg_gradient[support] = 0
        best_idx = neg_gradient.argmax()
        if neg_gradient[best_idx] <= tolerance:
            break
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(slot_sizes[best_idx], minlength=len(target)),
            ]
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ columns[-1]
        support = np.append(support, best_idx)
        coefficients = np.append(coefficients, 0)
        unconstrained = np.linalg.solve(gram, columns @ target)
        if unconstrained[-1] <= 0:  # The apparent improvement was floating-point error.
            break
        while (infeasible := np.flatnonzero(unconstrained <= 0)).size:
            step_sizes = coefficients[infeasible] / (
                coefficients[infeasible] - unconstrained[infeasible]
            )
            coefficients += step_sizes.min() * (unconstrained - coefficients)
            coefficients[infeasible[step_sizes.argmin()]] = 0
            is_positive = coefficients > 0
            support = support[is_positive]
            coefficients = coefficients[is_positive]
            columns = columns[is_positive]
            gram = gram[np.ix_(is_positive, is_positive)]
            unconstrained = np.linalg.solve(gram, columns @ target)
        coefficients = unconstrained
    repeats = np.zeros(len(slot_sizes))
    repeats[support] = coefficients
    return repeats


def best_fit_decreasing(histogram: list[int]) -> Counter[Recipe]:
    """Pack chunks, largest first, into the fullest sequences they fit, processing identical sequences in bulk."""
    capacity = len(histogram) - 1
    recipes_by_space: list[Counter[Recipe]] = [Counter() for _ in histogram]
    recipes_by_space[capacity][()] = sum(histogram)
    for size in range(capacity, 0, -1):
        remaining = histogram[size]
        while remaining:
            free_space = next(
                space for space in range(size, capacity + 1) if recipes_by_space[space]
            )
            recipe, n_available = recipes_by_space[free_space].popitem()
            per_sequence = min(free_space // size, remaining)
            n_sequences = min(n_available, remaining // per_sequence)
            recipes_by_space[free_space - per_sequence * size][
                recipe + (size,) * per_sequence
            ] += n_sequences
            if n_available > n_sequences:
                recipes_by_space[free_space][recipe] = n_available - n_sequences
            remaining -= n_sequences * per_sequence
    return Counter(
        {
            recipe: n_sequences
            for recipes in recipes_by_space[:capacity]
            for recipe, n_sequences in recipes.items()
        }
    )

"""Brute-force reference implementations of the library's distributed computations."""

import math
import statistics
from decimal import Decimal


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    current[-1] + 1,
                    previous[column + 1] + 1,
                    previous[column] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def sigma_clip(amounts: list[Decimal], max_passes: int = 20) -> tuple:
    """Clip log-scale outliers and return (passes that removed values, inlier count, outlier count, min, max)."""
    inliers, passes = amounts, 0
    while passes < max_passes:
        logs = [math.log(amount) for amount in inliers]
        mean, threshold = statistics.fmean(logs), 3 * statistics.pstdev(logs) + 1e-9
        remaining = [
            amount for amount, log in zip(inliers, logs) if abs(log - mean) <= threshold
        ]
        if len(remaining) == len(inliers):
            break
        inliers, passes = remaining, passes + 1
    return passes, len(inliers), len(amounts) - len(inliers), min(inliers), max(inliers)

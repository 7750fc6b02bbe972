"""Statistical tests of the hypothesis that a token was drawn at random from its encoding's alphabet."""

from collections import Counter
from itertools import pairwise
from math import erfc, exp, log, sqrt
from statistics import fmean
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes in each encoding's alphabet, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}

_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, or None if none does or it is all digits."""
    token_chars = set(token)
    candidates = (
        name
        for name, char_classes in ENCODINGS.items()
        if token_chars.issubset("".join(char_classes))
    )
    return None if token.isdigit() else next(candidates, None)


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the tests' p-values with Fisher's method: roughly uniform for random tokens, small otherwise.

    Short tokens give sparse counts over a large alphabet, so uniformity is also tested on character classes.
    """
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    class_lookup = [
        class_id for class_id, chars in enumerate(char_classes) for _ in chars
    ]
    char_ids = [alphabet.index(character) for character in token]
    class_ids = [class_lookup[char_id] for char_id in char_ids]
    p_values = (
        uniformity_p_value(char_ids, [1 / len(alphabet)] * len(alphabet)),
        uniformity_p_value(
            class_ids, [len(chars) / len(alphabet) for chars in char_classes]
        ),
        runs_p_value(class_ids),
        serial_correlation_p_value(char_ids),
    )
    neg_log_sum = -sum(log(max(p_value, _MIN_P_VALUE)) for p_value in p_values)
    return max(
        exp(-neg_log_sum) * (1 + neg_log_sum + neg_log_sum**2 / 2 + neg_log_sum**3 / 6),
        _MIN_P_VALUE,
    )


def uniformity_p_value(categories: list[int], expected_probs: list[float]) -> float:
    """Return Pearson's chi-squared p-value against ``expected_probs``, using the Wilson-Hilferty approximation."""
    n, dof = len(categories), len(expected_probs) - 1
    statistic = (
        sum(
            count * count / (n * expected_probs[category])
            for category, count in Counter(categories).items()
        )
        - n
    )
    variance = 2 / (9 * dof)
    return (
        erfc(((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / sqrt(2 * variance))
        / 2
    )


def runs_p_value(categories: list[int]) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test, generalized to any number of categories."""
    n = len(categories)
    sum_squares, sum_cubes = (
        sum(count**power for count in Counter(categories).values()) for power in (2, 3)
    )
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    excess_runs = (
        1
        + sum(prev != curr for prev, curr in pairwise(categories))
        - (n + 1 - sum_squares / n)
    )
    return erfc(abs(excess_runs) / sqrt(2 * variance)) if variance > 0 else 1.0


def serial_correlation_p_value(values: list[int]) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation."""
    n, mean = len(values), fmean(values)
    sum_squares = sum((value - mean) ** 2 for value in values)
    if not sum_squares:
        return 0.0
    correlation = (
        sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
        / sum_squares
    )
    return erfc(abs(correlation + 1 / n) * sqrt(n / 2))

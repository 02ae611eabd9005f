"""Statistical tests of whether a token was drawn at random from an encoding's alphabet.

Each test returns a p-value under the null hypothesis that the symbols are independent and uniform.
All functions build column expressions.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.expressions import bind_once, total, value_counts

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "_-",
}
_SYMBOL_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all the token's symbols, or null."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{alphabet}]*+$"), name)
            for name, alphabet in ENCODINGS.items()
        )
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine all tests into one p-value using Simes' method, which allows for their dependence."""
    alphabet = F.map_from_arrays(
        F.lit(list(ENCODINGS)), F.lit(list(ENCODINGS.values()))
    )[encoding]

    def combine_tests(symbols: Column) -> Column:
        alphabet_size = F.length(alphabet)
        p_values = [
            symbol_uniformity_test(symbols, alphabet_size),
            class_uniformity_test(token, alphabet),
            runs_test(symbols, alphabet_size),
            serial_correlation_test(symbols),
        ]
        sorted_p_values = F.sort_array(F.array(*p_values))
        return F.array_min(
            F.transform(sorted_p_values, lambda p, i: p * len(p_values) / (i + 1))
        )

    return bind_once(
        F.transform(F.split(token, ""), lambda char: F.position(char, alphabet) - 1),
        combine_tests,
    )


def symbol_uniformity_test(symbols: Column, alphabet_size: Column) -> Column:
    """Run a chi-squared test that symbol values are uniform over `[0, alphabet_size)`."""
    n = F.size(symbols)
    sum_of_squares = total(
        F.transform(value_counts(symbols), lambda entry: F.pow(entry["count"], 2))
    )
    return _chi_squared_tail(sum_of_squares * alphabet_size / n - n, alphabet_size - 1)


def class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared uniformity test with symbols binned into uppercase, lowercase and other.

    Using three bins retains statistical power when the token is shorter than its alphabet.
    """
    statistic, num_bins = F.lit(0.0), F.lit(0)
    for pattern in map(F.lit, _SYMBOL_CLASSES):
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        squared_deviation = F.pow(F.regexp_count(token, pattern) - expected, 2)
        statistic += F.coalesce(F.try_divide(squared_deviation, expected), F.lit(0.0))
        num_bins += F.regexp_like(alphabet, pattern).cast("int")
    return F.when(num_bins > 1, _chi_squared_tail(statistic, num_bins - 1)).otherwise(
        1.0
    )


def runs_test(symbols: Column, alphabet_size: Column) -> Column:
    """Apply a two-sided runs test to symbols in the lower versus upper half of the alphabet."""
    midpoint = alphabet_size / 2
    num_pairs = F.size(symbols) - 1
    transitions = F.filter(
        symbols, lambda x, i: (x < midpoint) != (F.get(symbols, i - 1) < midpoint)
    )
    return 2 * _normal_tail(
        F.abs(F.size(transitions) - num_pairs / 2) / F.sqrt(num_pairs / 4)
    )


def serial_correlation_test(symbols: Column) -> Column:
    """Test the symbol values for circular lag-1 autocorrelation."""
    n = F.size(symbols)

    def compute_autocorrelation(centred: Column) -> Column:
        lagged_product_sum = total(
            F.transform(centred, lambda x, i: x * centred[(i + 1) % n])
        )
        sum_of_squares = total(F.transform(centred, lambda x: x * x))
        return F.coalesce(F.try_divide(lagged_product_sum, sum_of_squares), F.lit(1.0))

    centred = bind_once(
        total(symbols) / n, lambda mean: F.transform(symbols, lambda x: x - mean)
    )
    return 2 * _normal_tail(
        F.abs(bind_once(centred, compute_autocorrelation) + 1 / (n - 1)) * F.sqrt(n)
    )


def benjamini_hochberg_threshold(
    p_values: Column, weights: Column, fdr: float
) -> Column:
    """Return the largest `p / weight` at which a hypothesis is rejected, or -1 if none is.

    Uses the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006), which
    controls the false discovery rate at `fdr`.
    """
    weighted_p_values = F.sort_array(
        F.zip_with(p_values, weights, lambda p, weight: p / weight)
    )

    def find_threshold(step: Column) -> Column:
        return F.array_max(
            F.filter(weighted_p_values, lambda p, i: p <= (i + 1) * step)
        )

    return F.coalesce(
        bind_once(F.try_divide(F.lit(fdr), total(weights)), find_threshold), F.lit(-1.0)
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""

    def tail_probability(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))

    return bind_once(degrees_of_freedom, tail_probability)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z (Abramowitz and Stegun, 26.2.16)."""

    def tail_probability(value: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(value))
        density = 0.3989423 * F.exp(-value * value / 2)
        upper_tail = density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        return F.when(value >= 0, upper_tail).otherwise(1 - upper_tail)

    return bind_once(z, tail_probability)

"""Statistical randomness tests for tokens, implemented with native Spark SQL expressions."""

import math
import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.text import evaluate_once

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# Alphabets commonly used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[-_+/]")
# Correlation between the runs and serial test statistics for uniformly distributed values.
_RUNS_SERIAL_CORRELATION = 0.75
_MAX_Z_SCORE = 10.0


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all the token's characters, or null."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
            for name, alphabet in ENCODINGS.items()
        )
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is uniformly random.

    The p-value is conditional on the token's length and encoding. Fisher's method combines four
    nearly independent tests: chi-squared tests between and within character classes, a runs test
    on the two halves of the alphabet, and a serial correlation test. Random tokens give p-values
    uniformly distributed from 0 to 1; words, identifiers and counters give p-values near 0. The
    token must have at least two characters.
    """
    alphabets = F.create_map(
        *(F.lit(part) for pair in ENCODINGS.items() for part in pair)
    )
    total_surprisal = evaluate_once(
        alphabets[encoding],
        lambda alphabet: _uniformity_surprisal(token, alphabet)
        + _serial_surprisal(token, alphabet),
    )
    return evaluate_once(
        total_surprisal, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6)
    )


def _uniformity_surprisal(token: Column, alphabet: Column) -> Column:
    """Sum the negative log p-values of the between-class and within-class chi-squared tests."""
    token_length = F.length(token)
    alphabet_size = F.length(alphabet)

    def chi_squared_term(observed: Column, probability: Column) -> Column:
        expected = token_length * probability
        return F.coalesce(
            F.try_divide((observed - expected) ** 2, expected), F.lit(0.0)
        )

    def add_symbol_term(acc: Column, symbol: Column) -> Column:
        return acc + chi_squared_term(
            token_length - F.length(F.replace(token, symbol)), 1 / alphabet_size
        )

    class_sizes = {
        pattern: F.regexp_count(alphabet, F.lit(pattern))
        for pattern in _CHARACTER_CLASSES
    }
    class_terms = (
        chi_squared_term(F.regexp_count(token, F.lit(pattern)), n / alphabet_size)
        for pattern, n in class_sizes.items()
    )
    statistics = F.struct(
        F.aggregate(F.split(alphabet, ""), F.lit(0.0), add_symbol_term).alias("total"),
        reduce(add, class_terms).alias("between"),
        reduce(add, map(F.signum, class_sizes.values())).alias("classes"),
    )
    return evaluate_once(
        statistics,
        lambda s: _chi_squared_surprisal(s["between"], s["classes"] - 1)
        + _chi_squared_surprisal(
            s["total"] - s["between"], alphabet_size - s["classes"]
        ),
    )


def _serial_surprisal(token: Column, alphabet: Column) -> Column:
    """Sum the negative log p-values of the runs test and the serial test decorrelated from it."""
    alphabet_size = F.length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = F.sqrt((alphabet_size**2 - 1) / 12)
    values = F.transform(
        F.split(token, ""), lambda c: (F.instr(alphabet, c) - mean) / stddev
    )
    # Adjacent signs multiply to -1 at a run boundary and 1 elsewhere, so the sum counts the runs.
    z_scores = evaluate_once(
        values,
        lambda xs: F.struct(
            evaluate_once(
                F.transform(xs, lambda x: F.signum(x)), _autocorrelation_z_score
            ).alias("runs"),
            _autocorrelation_z_score(xs).alias("serial"),
        ),
    )
    rho = _RUNS_SERIAL_CORRELATION
    return evaluate_once(
        z_scores,
        lambda z: _two_sided_surprisal(z["runs"])
        + _two_sided_surprisal((z["serial"] - rho * z["runs"]) / math.sqrt(1 - rho**2)),
    )


def _autocorrelation_z_score(values: Column) -> Column:
    """Return the lag-1 autocorrelation z-score, standard normal for i.i.d. standardised values."""
    num_pairs = F.size(values) - 1
    indices = F.sequence(F.lit(1), num_pairs)
    product_sum = F.aggregate(
        indices, F.lit(0.0), lambda acc, i: acc + values[i - 1] * values[i]
    )
    return product_sum / F.sqrt(num_pairs)


def _chi_squared_surprisal(statistic: Column, dof: Column) -> Column:
    """Return the negative log p-value using the Wilson-Hilferty (1931) cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_surprisal(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _two_sided_surprisal(z_score: Column) -> Column:
    return _normal_surprisal(F.abs(z_score)) - math.log(2)


def _normal_surprisal(z_score: Column) -> Column:
    """Return the negative log of the standard normal upper-tail probability.

    Uses the logistic approximation of Bowling et al. (2009).
    """
    capped_z_score = F.least(z_score, F.lit(_MAX_Z_SCORE))
    return evaluate_once(
        capped_z_score, lambda z: F.log1p(F.exp(1.5976 * z + 0.07056 * z**3))
    )

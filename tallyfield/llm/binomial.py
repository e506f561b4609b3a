"""Exact binomial tail probabilities and confidence bounds as Spark SQL expressions."""

from tallyfield.llm.text import let_binding

BISECTION_STEPS = 40


def _log_factorial(n: str) -> str:
    """Build SQL for ln(n!). Above 20, ``factorial`` overflows and Stirling's series is accurate to double precision."""
    correction = "1 / (12 * z) - 1 / (360 * pow(z, 3)) + 1 / (1260 * pow(z, 5)) - 1 / (1680 * pow(z, 7))"
    stirling_series = f"z * ln(z) - z + ln(2 * pi() * z) / 2 + {correction}"
    return let_binding(
        "z", f"double({n})", f"IF(z <= 20, ln(factorial(int(z))), {stirling_series})"
    )


def _binomial_cdf(k: str, n: str, p: str) -> str:
    """Build SQL for P(Binomial(n, p) <= k), summing downwards from k. Requires k / n <= p < 1.

    Terms more than 10 * sqrt(k) + 40 below k are negligible in double precision, so memory use is O(sqrt(k)).
    """
    log_coefficient = (
        f"{_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'{n} - {k}')}"
    )
    pmf_at_k = f"exp({log_coefficient} + {k} * ln({p}) + ({n} - {k}) * log1p(-{p}))"
    next_term = f"s.term * j / ({n} - j + 1) * (1 - {p}) / {p}"
    indices = f"sequence({k}, greatest(0, {k} - bigint(10 * sqrt({k})) - 40), -1)"
    step = f"(s, j) -> struct({next_term} AS term, s.total + {next_term} AS total)"
    return f"{pmf_at_k} * aggregate({indices}, struct(1D AS term, 1D AS total), {step}).total"


def clopper_pearson_upper_bound(k: str, n: str, alpha: str) -> str:
    """Build SQL for the Clopper-Pearson upper bound: the rate p at which P(Binomial(n, p) <= k) equals ``alpha``.

    ``alpha`` must be below 0.5. The bound is rounded up, and is 1 if every trial was an event or there were no trials.
    """
    half_intervals = (
        "struct(mid AS low, b.high AS high), struct(b.low AS low, mid AS high)"
    )
    step = let_binding(
        "mid",
        "(b.low + b.high) / 2",
        f"IF({_binomial_cdf(k, n, 'mid')} > {alpha}, {half_intervals})",
    )
    bisection = f"aggregate(sequence(1, {BISECTION_STEPS}), struct({k} / {n} AS low, 1D AS high), (b, _) -> {step}).high"
    return f"IF({k} >= {n}, 1D, {bisection})"

"""BG/NBD and Gamma-Gamma formulas as Spark column expressions.

Scoring a customer is a projection: the fitted parameters enter as literals (or,
when each group of customers has its own fit, as columns joined from a small
parameter table) and every customer's value is computed in the JVM, next to
its row.

Notation: x = frequency, t_x = recency and T = customer age (weeks), m = mean
spend per invoice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weeks per month used by the lifetime-value sum, and its monthly discount rate.
WEEKS_PER_MONTH = 4.345
MONTHLY_DISCOUNT = 0.01


@dataclass(frozen=True)
class BgNbdParams:
    """Purchase (r, alpha) and dropout (a, b) parameters; time unit weeks.
    Each field is a number or a column holding it."""

    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    """Spend-per-invoice parameters p, q, v (numbers or columns)."""

    p: float
    q: float
    v: float


def _c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def _death_odds(bg: BgNbdParams, x: Column, t_x: Column, T: Column) -> Column:
    """a/(b+x-1) * ((alpha+T)/(alpha+t_x))^(r+x), computed in logs, 0 when x = 0."""
    log_odds = (
        F.log(_lit(bg.a)) - F.log(_lit(bg.b) + x - 1)
        + (_lit(bg.r) + x) * (F.log(_lit(bg.alpha) + T) - F.log(_lit(bg.alpha) + t_x))
    )
    return F.when(x > 0, F.exp(log_odds)).otherwise(F.lit(0.0))


def probability_alive(bg: BgNbdParams, x="frequency", t_x="recency", T="T") -> Column:
    """P(active at T) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+t_x))^(r+x))."""
    x, t_x, T = _c(x).cast("double"), _c(t_x), _c(T)
    return F.lit(1.0) / (F.lit(1.0) + _death_odds(bg, x, t_x, T))


def expected_purchases(bg: BgNbdParams, t: float, x="frequency", t_x="recency",
                       T="T") -> Column:
    """Expected purchases in the next ``t`` weeks.

    E(t) = (a+b+x-1)/(a-1) (1 - H) / (1 + death odds) with
    H = (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z), z = t/(alpha+T+t)
    (Euler's form of the hypergeometric term). Writing eps = a-1 and
    L = ln(1-z), (1-H)/eps = -expm1(eps L)/eps - S exp(eps L), where S sums
    u_1 = A z/C, u_(k+1) = u_k (A+k)(eps+k) z / ((C+k)(k+1)) with A = a+b-1-r
    and C = a+b+x-1. That form has no singularity at a = 1 (there the first
    term is -L). The number of series terms comes from z, per customer.
    """
    if t <= 0:
        return F.lit(0.0)
    x, t_x, T = _c(x).cast("double"), _c(t_x), _c(T)
    age = _lit(bg.alpha) + T
    z = _lit(t) / (age + _lit(t))
    log_1mz = F.log(age) - F.log(age + _lit(t))
    eps = bg.a - 1.0
    big_a = bg.a + bg.b - 1.0 - bg.r
    big_c = _lit(bg.a + bg.b - 1.0) + x
    # Terms shrink by about z per step; 2 * ln(1e-16)/ln(z) + 30 covers the tail.
    terms = (F.ceil(F.lit(2 * 36.9) / -F.log(z)) + 30).cast("int")
    init = F.struct((_lit(big_a) * z / big_c).alias("u"), F.lit(0.0).alias("s"))

    def step(acc, k):
        kd = k.cast("double")
        nxt = acc["u"] * (_lit(big_a) + kd) * (_lit(eps) + kd) * z / ((big_c + kd) * (kd + 1))
        return F.struct(nxt.alias("u"), (acc["s"] + acc["u"]).alias("s"))

    series = F.aggregate(F.sequence(F.lit(1), terms), init, step, lambda acc: acc["s"])
    if isinstance(eps, Column):
        lead = F.when(eps == 0, -log_1mz).otherwise(-F.expm1(eps * log_1mz) / eps)
    else:
        lead = -log_1mz if eps == 0 else -F.expm1(_lit(eps) * log_1mz) / _lit(eps)
    one_minus_h = lead - series * F.exp(_lit(eps) * log_1mz)
    return big_c * one_minus_h / (F.lit(1.0) + _death_odds(bg, x, t_x, T))


def expected_average_profit(gg: GammaGammaParams, x="frequency", m="monetary") -> Column:
    """p (v + x m) / (p x + q - 1); fails the job where p x + q <= 1."""
    x, m = _c(x).cast("double"), _c(m)
    denom = _lit(gg.p) * x + _lit(gg.q - 1.0)
    value = _lit(gg.p) * (_lit(gg.v) + x * m) / denom
    return F.when(
        denom <= 0,
        F.raise_error(F.concat(
            F.lit("p*x + q <= 1: the spend model (p="), _lit(gg.p).cast("string"),
            F.lit(", q="), _lit(gg.q).cast("string"),
            F.lit(") has no finite mean for this customer"))),
    ).otherwise(value)


def discounted_clv(bg: BgNbdParams, gg: GammaGammaParams, months: int,
                   x="frequency", t_x="recency", T="T", m="monetary",
                   weeks_per_month: float = WEEKS_PER_MONTH,
                   discount: float = MONTHLY_DISCOUNT) -> Column:
    """sum over i = 1..months of M (E(i f) - E((i-1) f)) / (1+d)^i.

    Summed by parts so each E(i f) is evaluated once:
    sum_i E_i (w_i - w_(i+1)) for i < months, plus E_months w_months.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    w = [(1.0 + discount) ** -i for i in range(months + 2)]
    total = None
    for i in range(1, months + 1):
        weight = w[i] - w[i + 1] if i < months else w[i]
        term = expected_purchases(bg, i * weeks_per_month, x, t_x, T) * _lit(weight)
        total = term if total is None else total + term
    return expected_average_profit(gg, x, m) * total


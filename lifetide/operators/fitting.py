"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models.

A fit is a short series of Spark aggregates; no customer row reaches the driver.
Each damped Newton step evaluates the objective at a stencil of parameter points
around the current one (centre, +-h on each axis and on each pair of axes) in
one aggregate, and takes the gradient and Hessian by finite differences on the
driver. The log-gamma terms depend only on the frequency x and the parameters,
so they come from the frequency histogram (one row per distinct x). Many models
(one per country) are fitted in lock step: the same aggregate is grouped by the
model key and each group reads its own parameters.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.functions.models import BgNbdParams, GammaGammaParams
from lifetide.runtime import keep

# The per-partition likelihood code ships with each task by value, so executors
# need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BGNBD_PENALIZER = 0.001
GAMMA_GAMMA_PENALIZER = 0.01
START = 0.1  # starting value of every log-parameter
_STEP = 1e-4  # finite-difference step in log-parameter space
_GROUP = "_model_key"


class FitError(ValueError):
    """The input cannot be fitted (empty, or values the model rejects)."""


def _stencil(d: int) -> list[np.ndarray]:
    pts = [np.zeros(d)]
    for i in range(d):
        for s in (1, -1):
            e = np.zeros(d)
            e[i] = s * _STEP
            pts.append(e)
    for i, j in itertools.combinations(range(d), 2):
        for si, sj in itertools.product((1, -1), repeat=2):
            e = np.zeros(d)
            e[i], e[j] = si * _STEP, sj * _STEP
            pts.append(e)
    return pts


def _derivatives(values: list[float], d: int) -> tuple[float, np.ndarray, np.ndarray]:
    h = _STEP
    f0 = values[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    for i in range(d):
        fp, fm = values[1 + 2 * i], values[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 1 + 2 * d
    for i, j in itertools.combinations(range(d), 2):
        fpp, fpm, fmp, fmm = values[k:k + 4]
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        k += 4
    return f0, g, H


def _newton_step(g: np.ndarray, H: np.ndarray, lam: float) -> np.ndarray:
    """Step of the damped Newton method with the Hessian's eigenvalues made
    positive (a saddle or a flat direction never sends the step uphill)."""
    vals, vecs = np.linalg.eigh((H + H.T) / 2)
    vals = np.maximum(np.abs(vals), 1e-8) + lam
    step = -vecs @ ((vecs.T @ g) / vals)
    biggest = np.max(np.abs(step))
    return step * (2.0 / biggest) if biggest > 2.0 else step


class _Model:
    """One likelihood: per-row Spark terms plus driver-side histogram terms."""

    names: tuple[str, ...]
    penalizer: float

    columns: tuple[str, ...]

    def row_terms(self, params: np.ndarray, cols: dict) -> np.ndarray:
        """Per-row log-likelihood terms at each parameter point: shape (points, rows)."""
        raise NotImplementedError

    def histogram_term(self, params: np.ndarray, xs: np.ndarray, counts: np.ndarray,
                       n: float) -> float:
        raise NotImplementedError


class _BgNbd(_Model):
    names = ("r", "alpha", "a", "b")
    penalizer = BGNBD_PENALIZER

    columns = ("x", "t_x", "T", "w", "S")

    def row_terms(self, params, cols):
        r, alpha, a, b = (params[:, i:i + 1] for i in range(4))
        x, w, S = cols["x"], cols["w"], cols["S"]
        t_x, T = cols["t_x"] / S, cols["T"] / S
        u = -(r + x) * np.log(alpha + T)
        with np.errstate(divide="ignore", invalid="ignore"):
            v = np.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + t_x)
            lse = np.where(x > 0, np.maximum(u, v) + np.log1p(np.exp(-np.abs(u - v))), u)
        return w * lse

    def histogram_term(self, params, xs, counts, n):
        r, alpha, a, b = params
        lg = np.vectorize(math.lgamma)
        per_x = lg(r + xs) - lg(r) + lg(a + b) + lg(b + xs) - lg(b) - lg(a + b + xs)
        return float(np.sum(counts * per_x) + n * r * math.log(alpha))


class _GammaGamma(_Model):
    names = ("p", "q", "v")
    penalizer = GAMMA_GAMMA_PENALIZER

    columns = ("x", "m", "w")

    def row_terms(self, params, cols):
        p, q, v = (params[:, i:i + 1] for i in range(3))
        x, m, w = cols["x"], cols["m"], cols["w"]
        px = p * x
        return w * (q * np.log(v) + (px - 1) * np.log(m) + px * np.log(x)
                    - (px + q) * np.log(v + x * m))

    def histogram_term(self, params, xs, counts, n):
        p, q, _ = params
        lg = np.vectorize(math.lgamma)
        return float(np.sum(counts * (lg(p * xs + q) - lg(p * xs))) - n * math.lgamma(q))


@dataclass
class _State:
    theta: np.ndarray
    f: float = math.inf
    g: np.ndarray | None = None
    H: np.ndarray | None = None
    lam: float = 1e-3
    done: bool = False
    steps: int = 0


def _stencil_sums(model: _Model, data: DataFrame, points: dict, k: int) -> list:
    """Sum of each row's log-likelihood terms at every stencil point, per model.

    Each task evaluates its rows with NumPy (Arrow batches), adds them up and emits
    one row of partial sums per model at its end; the partials (at most partitions x models rows) are
    added on the driver, so a step is a single stage with no shuffle.
    """
    names = list(model.columns)

    def partial_sums(batches):
        import pandas as pd

        totals: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(_GROUP, sort=False):
                if key not in points:
                    continue
                cols = {c: part[c].to_numpy(dtype="float64") for c in names}
                sums = model.row_terms(points[key], cols).sum(axis=1)
                totals[key] = totals.get(key, 0) + sums
        if totals:
            yield pd.DataFrame([(key, *sums.tolist()) for key, sums in totals.items()],
                               columns=[_GROUP] + [f"s{j}" for j in range(k)])

    schema = f"{_GROUP} string, " + ", ".join(f"s{j} double" for j in range(k))
    partials = data.select(_GROUP, *names).mapInPandas(partial_sums, schema).collect()
    totals: dict = {}
    for r in partials:
        acc = totals.setdefault(r[_GROUP], np.zeros(k))
        acc += np.array([r[f"s{j}"] for j in range(k)])
    return [{_GROUP: g, **{f"s{j}": float(v[j]) for j in range(k)}} for g, v in totals.items()]


def _minimise(model: _Model, data: DataFrame, max_steps: int = 200, extra=None):
    """Fit one model per value of ``_GROUP`` in ``data``; returns
    (key -> (params, n), key -> extra aggregate row)."""
    d = len(model.names)
    aggs = [F.sum("w").alias("c")] + ([extra] if extra is not None else [])
    hist_rows = data.groupBy(_GROUP, "x").agg(*aggs).collect()
    hist: dict = {}
    extras: dict = {}
    for r in hist_rows:
        hist.setdefault(r[_GROUP], []).append((float(r["x"]), float(r["c"])))
        extras[r[_GROUP]] = r.asDict()
    if not hist:
        raise FitError("no customers to fit")
    hists = {k: (np.array([x for x, _ in v]), np.array([c for _, c in v])) for k, v in hist.items()}
    sizes = {k: float(c.sum()) for k, (_, c) in hists.items()}
    states = {k: _State(np.full(d, START)) for k in hists}
    for s in states.values():
        s.trial = s.theta.copy()
    stencil = _stencil(d)
    for _ in range(max_steps):
        active = [k for k, s in states.items() if not s.done]
        if not active:
            break
        points = {
            k: np.exp(states[k].trial[None, :] + np.array(stencil)) for k in active
        }
        rows = _stencil_sums(model, data, points, len(stencil))
        for row in rows:
            k = row[_GROUP]
            s = states[k]
            xs, cs = hists[k]
            n = sizes[k]
            values = []
            for j, off in enumerate(stencil):
                p = np.exp(s.trial + off)
                ll = row[f"s{j}"] + model.histogram_term(p, xs, cs, n)
                obj = -ll / n + model.penalizer * float(np.sum(p * p))
                values.append(obj if math.isfinite(obj) else math.inf)
            f0, g, H = _derivatives(values, d)
            s.steps += 1

            if math.isfinite(f0) and np.all(np.isfinite(g)) and f0 <= s.f + 1e-15 * abs(s.f):
                improved = s.f - f0
                s.theta, s.f, s.g, s.H = s.trial.copy(), f0, g, H
                s.lam = max(s.lam / 4, 1e-10)
                if np.max(np.abs(g)) < 1e-9 or (improved < 1e-14 and s.steps > 3):
                    s.done = True
                    continue
            else:
                s.lam *= 16
                if s.g is None or s.lam > 1e12:
                    raise FitError(f"fit of {model.names} did not improve from its start")
            step = _newton_step(s.g, s.H, s.lam)
            if np.max(np.abs(step)) < 1e-10:
                s.done = True
                continue
            s.trial = s.theta + step
    open_fits = [key for key, s in states.items() if not s.done]
    if open_fits:
        raise FitError(f"fit of {model.names} has not converged after {max_steps} steps for {open_fits}")
    return {k: (np.exp(s.theta), int(round(sizes[k]))) for k, s in states.items()}, extras


def _checked(summary: DataFrame, x: str, t_x: str | None, T: str | None, m: str | None) -> DataFrame:
    bad = F.col(x).isNull() | (F.col(x) != F.floor(F.col(x)))
    msg = "frequency must be a whole number"
    if t_x is not None:
        bad = bad | (F.col(t_x) < 0) | (F.col(t_x) > F.col(T))
        msg += "; recency must lie in [0, T]"
    if m is not None:
        bad = bad | (F.col(m) <= 0) | F.col(m).isNull()
        msg += "; monetary must be positive"
    # The filter evaluates the check on every row, so a bad row fails the job.
    return summary.filter(F.when(bad, F.raise_error(F.lit(msg))).otherwise(F.lit(True)))


def _with_group(summary: DataFrame, group: str | None) -> DataFrame:
    key = F.col(group) if group else F.lit("all")
    return summary.withColumn(_GROUP, key.cast("string"))


def bgnbd_fit_many(summary: DataFrame, group: str | None = None, x="frequency",
                   t_x="recency", T="T") -> dict:
    """BG/NBD fits per value of ``group`` (or one fit). Times are divided by the
    group's largest T before fitting and alpha is scaled back afterwards."""
    data = _checked(_with_group(summary, group), x, t_x, T, None)
    # Customers with equal (x, t_x, T) share one weighted row; times are in
    # whole days / 7, so this table is bounded by the span of the data.
    grouped = data.select(
        _GROUP, F.col(x).cast("double").alias("x"), F.col(t_x).cast("double").alias("t_x"),
        F.col(T).cast("double").alias("T"),
    ).groupBy(_GROUP, "x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("w"))
    # The time scale S (largest T of each model, one row for each) rides along as a column.
    # The rows are dealt by all their values, so every task has a share of each model.
    scales = data.groupBy(_GROUP).agg(F.max(F.col(T).cast("double")).alias("S"))
    parts = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compressed = keep(grouped.join(F.broadcast(scales), _GROUP).repartition(parts, "x", "t_x", "T"))
    try:
        fits, extra = _minimise(_BgNbd(), compressed, extra=F.max("S").alias("S"))
    finally:
        compressed.unpersist()
    scales = {k: v["S"] for k, v in extra.items()}
    out = {}
    for k, (p, n) in fits.items():
        r, a_scaled, a, b = p
        out[k] = (BgNbdParams(float(r), float(a_scaled * scales[k]), float(a), float(b)), n)
    return out


def gamma_gamma_fit_many(summary: DataFrame, group: str | None = None, x="frequency",
                         m="monetary") -> dict:
    data = _checked(_with_group(summary, group), x, None, None, m)
    rows = keep(data.select(
        _GROUP, F.col(x).cast("double").alias("x"), F.col(m).alias("m"),
        F.lit(1.0).alias("w"),
    ))
    try:
        fits, _ = _minimise(_GammaGamma(), rows)
    finally:
        rows.unpersist()
    return {k: (GammaGammaParams(*(float(v) for v in p)), n) for k, (p, n) in fits.items()}


def bgnbd_fit(summary: DataFrame, **cols) -> tuple[BgNbdParams, int]:
    """One BG/NBD fit; returns the parameters and the number of customers."""
    return bgnbd_fit_many(summary, None, **cols)["all"]


def gamma_gamma_fit(summary: DataFrame, **cols) -> tuple[GammaGammaParams, int]:
    return gamma_gamma_fit_many(summary, None, **cols)["all"]

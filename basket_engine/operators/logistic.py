"""Logistic regression fitted with Newton's method in a few passes over the rows.

Rows hold numbers and category codes (see ``FittedPreprocessing.statement``), so
no task builds one-hot vectors: each adds up its rows' part of the gradient and of
the second derivatives with numpy, Spark totals the parts, and the caller solves one
system of the design's width. Near the optimum each step squares the error; correlated
columns, which cost gradient methods hundreds of passes, don't slow it down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.operators.preprocess import FittedPreprocessing


def _totals(rows: DataFrame, n_numbers: int, sizes: list[int], weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives at ``weights``, one after the other.

    The one column of ``rows`` is an array of the label, the row's weight, the numbers and one
    code for each of ``sizes``: it reaches Python sooner than as many columns would."""
    width, head = len(weights), n_numbers + 1
    begins = np.cumsum([head, *sizes])[:-1].tolist()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, bend = 0.0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            y, weight, *columns = np.ascontiguousarray(
                values.reshape(batch.num_rows, 2 + n_numbers + len(sizes)).T)
            numbers = np.stack([np.ones(len(y)), *columns[:n_numbers]])
            codes = [c.astype(np.int64) for c in columns[n_numbers:]]
            logit = weights[:head] @ numbers
            for begin, code in zip(begins, codes):
                logit += weights[begin + code]
            chance = np.exp(-np.logaddexp(0, -logit))
            loss += weight @ (np.logaddexp(0, logit) - y * logit)
            miss, spread = weight * (chance - y), weight * chance * (1 - chance)
            slope[:head] += numbers @ miss
            spreads = numbers * spread
            bend[:head, :head] += spreads @ numbers.T
            for i, (begin, size, code) in enumerate(zip(begins, sizes, codes)):
                own = slice(begin, begin + size)
                slope[own] += np.bincount(code, miss, size)
                for k in range(head):
                    bend[k, own] += np.bincount(code, spreads[k], size)
                for other, n, more in zip(begins[:i], sizes, codes):
                    bend[other:other + n, own] += np.bincount(
                        more * size + code, spread, n * size).reshape(n, size)
        for begin, size in zip(begins, sizes):
            own = np.arange(begin, begin + size)
            bend[own, own] = bend[0, own]
        parts = np.concatenate([[loss], slope, bend.ravel()])
        at = np.flatnonzero(parts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(parts[at])], ["place", "part"])

    total = np.zeros(1 + width + width * width)
    summed = (rows.mapInArrow(add_up, "place long, part double").groupBy("place")
              .agg(F.sum("part").alias("part")).toArrow())
    total[summed["place"].to_numpy()] = summed["part"].to_numpy()
    return total


def fit_logistic(train: DataFrame, fitted: FittedPreprocessing, c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-6, label: str = "y", weight: str | None = None) -> SQLTransformer:
    """The stage that adds ``probability`` to rows coded by ``fitted``.

    Minimises the weighted log loss plus the squared coefficients over ``2 c``; the
    intercept goes free. Stops when no coefficient moves by more than ``tol``. ``train``
    is read once a step, so it should be stored."""
    sizes = [len(fitted.vocab[name]) for name in fitted.encoded]
    rows = fitted.coding().transform(train).select(F.array(
        F.col(label).cast("double"), F.col(weight).cast("double") if weight else F.lit(1.0),
        *[f"{name}__num" for name in fitted.scaled],
        *[f"{name}__idx" for name in fitted.encoded]).alias("values"))
    head = len(fitted.scaled) + 1
    width = head + sum(sizes)
    # The last code of a column stands for its first category and has no coefficient.
    free = np.setdiff1d(np.arange(width), head - 1 + np.cumsum(sizes, dtype=int))
    penalty = np.where(free > 0, 1.0 / c, 0.0)
    best, lowest, step = np.zeros(len(free)), np.inf, np.zeros(len(free))
    for _ in range(max_iter):
        tried = best + step
        weights = np.zeros(width)
        weights[free] = tried
        total = _totals(rows, head - 1, sizes, weights)
        loss = total[0] + penalty @ tried ** 2 / 2
        if not np.isfinite(loss):
            raise ValueError("labels, weights and features must be finite numbers")
        if loss > lowest * (1 + 1e-12):  # too far: go half the way
            step = step / 2
        else:
            best, lowest = tried, loss
            bend = total[1 + width:].reshape(width, width)
            bend = (np.triu(bend) + np.triu(bend, 1).T)[np.ix_(free, free)] + np.diag(penalty)
            step = -np.linalg.solve(bend, total[1:1 + width][free] + penalty * best)
        if np.abs(step).max() <= tol:
            break
    weights = np.zeros(width)
    weights[free] = best + step
    return SQLTransformer(statement=_statement(fitted, weights.tolist()))


def _statement(fitted: FittedPreprocessing, weights: list[float]) -> str:
    """The SQL of the fitted model, coefficients inlined."""
    intercept, at = weights[0], len(fitted.scaled) + 1
    terms = [f"{intercept!r}D"]
    terms += [f"{w!r}D * `{name}__num`" for w, name in zip(weights[1:], fitted.scaled)]
    for name in fitted.encoded:
        size = len(fitted.vocab[name])
        values = ", ".join(f"{w!r}D" for w in weights[at:at + size])
        terms.append(f"element_at(array({values}), CAST(`{name}__idx` AS INT) + 1)")
        at += size
    return f"SELECT *, 1D / (1D + exp(-({' + '.join(terms)}))) AS probability FROM __THIS__"

import numpy as np
import pytest

from basket_engine.operators import logistic
from basket_engine.operators import preprocess as pp


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: two nearly equal numbers, one number and two categories."""
    draw = np.random.default_rng(3)
    number = draw.normal(size=3000)
    twin, other = number + draw.normal(scale=1e-3, size=3000), draw.exponential(size=3000)
    kind, place = draw.integers(0, 5, 3000), draw.integers(0, 40, 3000)
    chance = 1 / (1 + np.exp(-(number + 0.3 * kind - other - 1)))
    y = (draw.random(3000) < chance).astype(int)
    return spark.createDataFrame(
        [tuple(r) for r in zip(y.tolist(), (1.0 + y).tolist(), number.tolist(), twin.tolist(),
                               other.tolist(), kind.tolist(), place.tolist())],
        "y int, weight double, number double, twin double, other double, kind int, place int"
    ).repartition(4).checkpoint()


def test_few_passes_find_the_optimum(rows, monkeypatch):
    passes, totals = [], logistic._totals
    monkeypatch.setattr(logistic, "_totals", lambda *a: passes.append(1) or totals(*a))
    fitted = pp.fit_preprocessing(rows, ["number", "twin", "other"], ["kind", "place"])
    stage = logistic.fit_logistic(rows, fitted, c=0.5, weight="weight")
    assert len(passes) <= 12

    # At the optimum the loss has no slope along any column of the one-hot design,
    # and the coefficients can be told from the slopes: slope + coefficient / c = 0.
    coded = pp.preprocessing_pipeline(fitted).fit(rows).transform(rows)
    scored = stage.transform(coded).select("features", "y", "weight", "probability").collect()
    design = np.array([r.features.toArray() for r in scored])
    y, weight, chance = np.array([[r.y, r.weight, r.probability] for r in scored]).T
    miss = weight * (chance - y)
    coefficients = -0.5 * (miss @ design)
    logit = np.log(chance / (1 - chance)) - design @ coefficients
    assert abs(miss.sum()) < 1e-6
    assert np.ptp(logit) < 1e-6  # what is left is the intercept


def test_missing_labels_are_refused(spark, rows):
    fitted = pp.fit_preprocessing(rows, ["number"], ["kind"])
    broken = rows.selectExpr("nullif(y, 1) AS y", "number", "kind")
    with pytest.raises(ValueError):
        logistic.fit_logistic(broken, fitted)


def test_each_pass_hands_python_a_single_column(rows, monkeypatch):
    widths, totals = [], logistic._totals
    monkeypatch.setattr(logistic, "_totals",
                        lambda found, *a: widths.append(len(found.columns)) or totals(found, *a))
    fitted = pp.fit_preprocessing(rows, ["number", "other"], ["kind"])
    logistic.fit_logistic(rows, fitted)
    assert set(widths) == {1}

"""Quality scores of documents from their statistics.

Random Fourier features approximate a Gaussian kernel over standardised text
statistics.  Tasks sum the normal equations of their rows, ridge weights
follow from the total, and an isotonic fit turns raw scores into shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import calibrated, fit_calibration, training_rows
from ledgerline.session import materialize

FEATURES = 256
RIDGE = 1e-2
#: Width of the Gaussian kernel in standard deviations of a statistic.
BANDWIDTH = 4.0

_DIGITS, _UPPER, _LOWER = np.arange(48, 58), np.arange(65, 91), np.arange(97, 123)
_SYMBOLS = np.frombuffer(b"#$%&*+<=>@\\^_`{|}~/", np.uint8)


def statistics(text: str) -> list[float]:
    """Figures that tell prose from tables, noise, shouting and repetition."""
    data = text.encode("utf-8", "replace")
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256, np.int64)
    size = max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    stops = int(chars[46] + chars[33] + chars[63])
    letters = max(1, int(chars[_UPPER].sum() + chars[_LOWER].sum()))
    return [
        np.log1p(len(words)),
        size / n,
        len(counts) / n**0.8,
        max(counts.values(), default=0) / n,
        chars[_UPPER].sum() / letters,
        chars[_DIGITS].sum() / size,
        chars[_SYMBOLS].sum() / size,
        chars[33] / n,
        stops / n,
        chars[44] / n,
        chars[128:].sum() / size,
        np.log1p(n / max(1, len(lines))),
        len(set(lines)) / max(1, len(lines)),
        len(set(zip(words, words[1:]))) / n,
        (chars < 1)[97:123].sum() / 26,
    ]


def _fourier(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Cosine features of standardised rows, with a constant in front."""
    draw = np.random.default_rng(11)
    weights = draw.normal(size=(x.shape[1], FEATURES)) / BANDWIDTH
    shift = draw.uniform(0, 2 * np.pi, FEATURES)
    z = np.clip((x - mean) / spread, -8, 8)
    return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / FEATURES) * np.cos(z @ weights + shift)])


def _statistics_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"x": [statistics(t) for t in frame["text"]], "label": frame["label"], "calibrate": frame["calibrate"]})


class QualityModel:
    """A fitted scorer: ``score(documents)`` adds a column between 0 and 1."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray):
        self.mean, self.spread, self.weights, self.calibration = mean, spread, weights, None

    def raw(self, text: Column) -> Column:
        mean, spread, weights = self.mean, self.spread, self.weights

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            out = []
            for start in range(0, len(texts), 1000):
                x = np.array([statistics(t or "") for t in texts.iloc[start : start + 1000]])
                out.append(_fourier(x, mean, spread) @ weights)
            return pd.Series(np.concatenate(out) if out else [], dtype="float64")

        return score(text)

    def score(self, documents: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        return calibrated(documents.withColumn("_raw", self.raw(F.col(text))), self.calibration, "_raw", output)


def fit_quality(documents: DataFrame, labels: DataFrame, allowed: Column | None = None, label: str = "quality", **columns) -> QualityModel:
    """Fit on the labelled rows that ``allowed`` (a condition on ``labels``) admits.

    NULL texts count as empty ones, which have a score too.  Without any
    labelled row every document scores 0.5.
    """
    rows = materialize(training_rows(documents, labels, label, allowed, **columns).mapInPandas(_statistics_rows, "x array<double>, label double, calibrate boolean"), "quality-training")
    fitting = rows.filter("not calibrate")
    width = len(statistics(""))
    moments = fitting.agg(F.count("*"), *(f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.array([0.5] + [0.0] * FEATURES))
    mean, spread = np.array(moments[1::2]), np.array(moments[2::2])
    spread = np.where(spread > 1e-9, spread, 1.0)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            z = _fourier(np.stack(frame["x"]), mean, spread) if len(frame) else np.zeros((0, FEATURES + 1))
            total += z.T @ np.column_stack([z, frame["label"]])
        yield pd.DataFrame({"sums": [total.ravel()]})

    # The sample is bounded, so a few tasks suffice and a few matrices reach the driver.
    parts = fitting.coalesce(8).mapInPandas(equations, "sums array<double>").collect()
    total = sum(np.array(p["sums"]) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(mean, spread, weights)

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(_fourier(np.stack(x), mean, spread) @ weights) if len(x) else pd.Series([], dtype="float64")

    model.calibration = fit_calibration(rows.filter("calibrate").select(raw("x").alias("raw"), "label"))
    return model

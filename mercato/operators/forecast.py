"""Forecast of each category's revenue, measured on months that it has not seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import month_index

HORIZON = 3  # months forecast, and held out to measure the error


def _smoothed(months: np.ndarray, weight: float) -> float:
    level = months[0]
    for value in months[1:]:
        level += weight * (value - level)
    return float(level)


#: Ways to tell the level of the next months from the past ones.
MODELS = {
    **{f"average of {k} months": lambda m, k=k: float(np.mean(m[-k:])) for k in (3, 6, 9, 12)},
    **{f"median of {k} months": lambda m, k=k: float(np.median(m[-k:])) for k in (3, 5, 7, 9, 12)},
    **{f"smoothing by {w}": lambda m, w=w: _smoothed(m, w) for w in (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)},
}


def model_forecasts(months: np.ndarray) -> Iterator[tuple[str, float, float]]:
    """Each model's forecast after `months`, and its error when it forecast the later half of them."""
    origins = range(max(len(months) // 2, 1), len(months) - HORIZON + 1)
    for name, model in MODELS.items():
        past_error = sum(float(np.abs(months[o:o + HORIZON] - model(months[:o])).sum()) for o in origins)
        yield name, max(model(months), 0.0) if len(months) else 0.0, past_error


def category_revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Expected revenue of every category in the three months after the last full one.

    `monthly` holds month, category_english and revenue; months without revenue count as 0, rows
    without month are left out. The last full month is the one before the latest. All
    categories share the model whose forecasts of earlier months were closest.
    model_error is the mean absolute error over the last three full months when they are
    forecast, model choice included, from the months before; naive_error is that of repeating
    the month before them. Without earlier months, forecasts are 0.
    """
    rows = monthly.where("month IS NOT NULL").select("month", "category_english", month_index(F.col("month")).alias("at"),
                                                     F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"))
    span = F.broadcast(rows.agg(F.min("at").alias("first"), F.max("at").alias("latest"), F.max("month").alias("latest_month")))
    series = rows.groupBy("category_english").agg(F.collect_list("at").alias("at"), F.collect_list("revenue").alias("revenue")).crossJoin(span)

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                full = np.zeros(row["latest"] - row["first"] + 1)
                np.add.at(full, np.array(row["at"]) - row["first"], row["revenue"])
                full = full[:-1]  # the latest month may not be over
                known, held_out = full[:-HORIZON], full[-HORIZON:]
                naive = float(np.abs(held_out - (known[-1] if len(known) else 0)).mean()) if len(held_out) else None
                for (name, ahead, past), (_, expected, past_known) in zip(model_forecasts(full), model_forecasts(known)):
                    error = float(np.abs(held_out - expected).mean()) if len(held_out) else None
                    found.append((row["category_english"], row["latest_month"], name, ahead, past, error, past_known, naive))
            yield pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*found), types)], names)

    names = ["category_english", "latest_month", "model", "forecast_revenue", "past_error", "model_error", "past_error_known", "naive_error"]
    types = [pa.string(), pa.date32(), pa.string(), *[pa.float64()] * 5]
    tried = series.mapInArrow(forecast, "category_english STRING, latest_month DATE, model STRING, " + ", ".join(f"{n} DOUBLE" for n in names[3:]))
    # one row per model: the best for the future, and the best that was known before the held-out months
    totals = tried.groupBy("model").agg(F.sum("past_error").alias("a"), F.sum("past_error_known").alias("b"))
    best = F.broadcast(totals.agg(F.min(F.struct("a", "model")).alias("now"), F.min(F.struct("b", "model")).alias("then")))
    chosen = tried.crossJoin(best).groupBy("category_english", "latest_month").agg(
        F.max(F.when(F.col("model") == F.col("now.model"), F.col("forecast_revenue"))).alias("forecast_revenue"),
        F.max(F.when(F.col("model") == F.col("then.model"), F.col("model_error"))).alias("model_error"),
        F.max("naive_error").alias("naive_error"))
    return chosen.select("category_english", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead"), "latest_month",
                         "forecast_revenue", "model_error", "naive_error").select(
        "category_english", F.add_months("latest_month", F.col("ahead")).alias("month"), "forecast_revenue", "model_error", "naive_error")

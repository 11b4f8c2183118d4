"""Per-carrier least-squares fare lines, computed with SQL regression
aggregates in one ``groupBy`` (partial aggregation per task, no per-carrier
loop and no carrier's rows held together)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREDICTORS = {"air_time": "minutes", "distance": "distance"}


def regression_extract(sound: DataFrame, regression_ok: DataFrame | None = None,
                       years: tuple[int, int] = (2010, 2014), active_year: int = 2015,
                       time_col: str = "air_time") -> DataFrame:
    """``carrier, minutes, distance, price`` of rows in the inclusive year range
    whose carrier has a sound row in ``active_year``.

    ``sound`` are rows sound under the standard rules (they define activity);
    ``regression_ok`` the rows that also pass the regression rules (defaults to
    ``sound`` with non-null air time and distance).
    """
    if regression_ok is None:
        regression_ok = sound.filter(F.col("air_time").isNotNull() & F.col("distance").isNotNull())
    active = sound.filter(F.col("year") == active_year).select("carrier").distinct()
    rows = regression_ok.filter(F.col("year").between(*years)).join(active, "carrier", "left_semi")
    return rows.select("carrier", F.col(time_col).cast("int").alias("minutes"),
                       F.col("distance").cast("int").alias("distance"), "price")


def _moments(extract: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, x in PREDICTORS.items():
        aggs += [F.regr_slope("price", x).alias(f"{name}_slope"),
                 F.regr_intercept("price", x).alias(f"{name}_intercept"),
                 F.regr_sxx("price", x).alias(f"{name}_sxx"),
                 F.regr_sxy("price", x).alias(f"{name}_sxy"),
                 F.regr_syy("price", x).alias(f"{name}_syy"),
                 F.regr_count("price", x).alias(f"{name}_n")]
    return extract.groupBy("carrier").agg(*aggs)


def fit_price_lines(extract: DataFrame) -> DataFrame:
    """Two rows per carrier: fare on air time and fare on distance."""
    m = _moments(extract)
    lines = F.array(*[F.struct(F.lit(name).alias("predictor"),
                               F.col(f"{name}_slope").alias("slope"),
                               F.col(f"{name}_intercept").alias("intercept"))
                      for name in PREDICTORS])
    return m.select("carrier", F.inline(lines), "n").select(
        "carrier", "predictor", "slope", "intercept", "n")


def _rmse(name: str) -> F.Column:
    sxx, sxy, syy, n = (F.col(f"{name}_{s}") for s in ("sxx", "sxy", "syy", "n"))
    rss = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    return F.when(sxx > 0, F.sqrt(rss / n))


def compare_predictors(extract: DataFrame) -> DataFrame:
    """RMSE (divided by n) of both lines and the better predictor per carrier."""
    m = _moments(extract).select("carrier", _rmse("air_time").alias("rmse_time"),
                                 _rmse("distance").alias("rmse_distance"))
    better = (F.when(F.col("rmse_time").isNull() | F.col("rmse_distance").isNull(), None)
              .when(F.col("rmse_time") < F.col("rmse_distance"), "air_time")
              .otherwise("distance"))
    return m.select("carrier", "rmse_time", "rmse_distance", better.alias("better"))


def rank_carriers(lines: DataFrame, at: float = 200) -> DataFrame:
    """Carriers ranked by the fare their air-time line predicts at ``at`` minutes."""
    fitted = (lines.filter((F.col("predictor") == "air_time") & F.col("slope").isNotNull())
              .select("carrier", (F.col("intercept") + F.lit(float(at)) * F.col("slope"))
                      .alias("fitted_price")))
    return fitted.select("carrier", "fitted_price",
                         F.rank().over(Window.orderBy("fitted_price")).alias("rank"))

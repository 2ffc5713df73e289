"""Forecast a year of monthly revenue per article family.

Monthly revenue for a single family is noisy, but all families share the company's seasonality and
trend. These are estimated from total revenue, and only the level is estimated per family.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerstar.functions.conversions import as_time
from ledgerstar.functions.money import TOTAL_TYPE, total
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)

MONTHS_PER_YEAR = 12


def estimate_seasonal_trend(history: np.ndarray) -> np.ndarray:
    """Return seasonality times trend for each month of ``history`` (a years x months array of totals) and the next year."""
    history = history.clip(min=0)
    yearly_totals = history.sum(axis=1)
    years = np.arange(len(history) + 1)
    active_years = np.flatnonzero(yearly_totals)
    if not len(active_years):
        return np.ones(len(years) * MONTHS_PER_YEAR)
    seasonality = (history[active_years] / yearly_totals[active_years, None]).mean(
        axis=0
    )
    growth_rate = (
        np.polyfit(active_years, np.log(yearly_totals[active_years]), 1)[0]
        if len(active_years) > 2
        else 0.0
    )
    return np.outer(np.exp(growth_rate * years), seasonality).ravel()


def forecast_months(monthly_df: DataFrame, history_years: int) -> DataFrame:
    """Forecast twelve months per family from its ``revenue`` per ``month_no`` (0 is the first month of history).

    The forecast covers the year after the history. Its revenue is reported as ``actual`` and excluded from training.
    """
    history_months = history_years * MONTHS_PER_YEAR
    monthly_totals = dict(
        monthly_df.filter(col("month_no") < history_months)
        .groupBy("month_no")
        .sum("revenue")
        .collect()
    )
    history = np.array(
        [float(monthly_totals.get(month_no, 0)) for month_no in range(history_months)]
    ).reshape(-1, MONTHS_PER_YEAR)
    pattern_sql = ", ".join(
        f"{weight!r}D" for weight in estimate_seasonal_trend(history).tolist()
    )

    # Each family's map has at most one entry per month, regardless of its line count.
    families_df = monthly_df.groupBy("code_famille").agg(
        expr("map_from_entries(collect_list(struct(month_no, revenue))) AS revenues"),
        expr(
            f"min(month_no) DIV {MONTHS_PER_YEAR} * {MONTHS_PER_YEAR} AS first_year_start"
        ),
        expr(f"array({pattern_sql}) AS pattern"),
    )
    # The level is the interquartile mean of the family's monthly revenue-to-pattern ratios, from its
    # first year onwards, which makes it robust to a single outlier order.
    ratios_df = families_df.selectExpr(
        "*",
        f"""array_sort(transform(
            filter(sequence(0, {history_months - 1}), m -> m >= first_year_start AND pattern[m] > 0),
            m -> coalesce(double(revenues[m]), 0D) / pattern[m]
        )) AS ratios""",
    ).selectExpr(
        "*",
        "slice(ratios, int(size(ratios) / 4) + 1, size(ratios) - 2 * int(size(ratios) / 4)) AS middle",
    )
    horizon_df = ratios_df.selectExpr(
        "*",
        "coalesce(try_divide(aggregate(middle, 0D, (sum, ratio) -> sum + ratio), size(middle)), 0D) AS level",
        f"explode(sequence({history_months}, {history_months + MONTHS_PER_YEAR - 1})) AS month_no",
    )
    return horizon_df.selectExpr(
        "code_famille",
        f"month_no - {history_months} + 1 AS mois",
        f"CAST(coalesce(revenues[month_no], 0) AS {TOTAL_TYPE}) AS actual",
        f"CAST(coalesce(revenues[month_no - {MONTHS_PER_YEAR}], 0) AS {TOTAL_TYPE}) AS last_year",
        "level * pattern[month_no] AS forecast",
    )


def forecast_family_sales(
    spark: SparkSession, source_dir: str, year: int = 2024, history_years: int = 5
) -> DataFrame:
    """Forecast each family's monthly revenue for ``year`` from prior years and return it alongside the actuals."""
    erp = ErpSource(spark, source_dir)
    lines_df = erp.sales_lines(
        "ar_ref", do_date=as_time("do_date"), value=compute_line_value()
    )
    period_df = lines_df.filter(F.year("do_date").between(year - history_years, year))
    month_no = expr(
        f"(year(do_date) - {year - history_years}) * {MONTHS_PER_YEAR} + month(do_date) - 1 AS month_no"
    )
    sales_df = erp.with_family(period_df).filter("code_famille IS NOT NULL")
    monthly_df = checkpoint_eagerly(
        sales_df.groupBy("code_famille", month_no).agg(total("value").alias("revenue"))
    )
    forecasts_df = checkpoint_eagerly(forecast_months(monthly_df, history_years))
    absolute_errors = forecasts_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(last_year - actual))"
    ).first()
    log.info(
        "family forecast: absolute error %s, against %s for repeating last year",
        *absolute_errors,
    )
    return forecasts_df

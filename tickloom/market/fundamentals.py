"""Quarterly financial reports and point-in-time joins to prices that avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change, finite_or_null
from tickloom.market.prices import (
    DAILY_KEYS,
    pack_series,
    expanding_window,
    with_market_return,
)
from tickloom.operators.asof import asof_join
from tickloom.operators.cleaning import keep_latest
from tickloom.operators.slicing import NO_SPLITS

PERIOD_KEYS = ("symbol", "period_end")
# Restatements get a new id, but ids do not follow the order of announcement.
VERSION_ORDER = ("announced_on", "report_id")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest announced report per symbol and period, with the number of versions."""
    versions = reports.dropDuplicates(["report_id"])
    return keep_latest(versions, PERIOD_KEYS, VERSION_ORDER, count_as="n_versions")


def compute_ttm_revenue(reports: DataFrame) -> DataFrame:
    """Derive quarterly revenue, TTM revenue and year-over-year growth from year-to-date revenue.

    Lags use calendar quarters, so a missing report yields null rather than the wrong quarter.
    """
    period_end = F.col("period_end")
    revenue = F.col("revenue")
    quarter = F.quarter(period_end)
    is_quarter_end = (period_end == F.last_day(period_end)) & (
        F.month(period_end) % 3 == 0
    )
    quarterly = reports.filter(is_quarter_end).select(
        *PERIOD_KEYS, *VERSION_ORDER, "revenue"
    )
    quarter_window = Window.partitionBy("symbol").orderBy("quarter_number")

    def lag_quarters(value: Column, max_lag: int, min_lag: int) -> Column:
        return F.max(value).over(quarter_window.rangeBetween(-max_lag, -min_lag))

    last_annual_revenue = lag_quarters(F.when(quarter == 4, revenue), 3, 1)
    quarter_revenue = F.when(quarter == 1, revenue).otherwise(
        revenue - lag_quarters(revenue, 1, 1)
    )
    ttm_revenue = F.when(quarter == 4, revenue).otherwise(
        revenue + last_annual_revenue - lag_quarters(revenue, 4, 4)
    )
    current = F.col("quarter_revenue").cast("double")
    prior_year = F.col("year_before")
    return (
        keep_latest(quarterly, PERIOD_KEYS, VERSION_ORDER)
        .withColumn("quarter_number", F.year(period_end) * 4 + quarter)
        .withColumns(
            {
                "quarter_revenue": quarter_revenue.cast("decimal(20,2)"),
                "trailing_revenue": ttm_revenue.cast("decimal(20,2)"),
            }
        )
        .withColumn("year_before", lag_quarters(current, 4, 4))
        .withColumn(
            "yearly_growth",
            F.when(prior_year > 0, relative_change(current, prior_year)),
        )
        .select(*PERIOD_KEYS, "quarter_revenue", "trailing_revenue", "yearly_growth")
    )


def with_point_in_time_report(
    series: DataFrame, reports: DataFrame, *report_cols: str
) -> DataFrame:
    """Add ``report_id``, ``period_end`` and ``report_cols`` from the latest report as of each day.

    A report is available from the day after its announcement. The latest period takes precedence,
    so a restatement of an older period never replaces a newer period's report.
    """
    report = F.struct("period_end", *VERSION_ORDER, *report_cols)
    available_reports = (
        reports.filter(F.isnotnull("announced_on"))
        .groupBy("symbol", F.date_add("announced_on", 1).alias("trade_date"))
        .agg(F.max(report).alias("report"))
        .withColumn("report", F.max("report").over(expanding_window()))
        .select(
            *DAILY_KEYS,
            *[f"report.{name}" for name in ("report_id", "period_end", *report_cols)],
        )
    )
    # Both sides are at daily granularity here, so each symbol fits in a single task.
    return asof_join(
        series, available_reports, by=["symbol"], on="trade_date", cuts=NO_SPLITS
    )


def with_valuation(
    closes: DataFrame, reports: DataFrame, *report_cols: str
) -> DataFrame:
    """Add each day's point-in-time report and derive ``market_cap`` and ``book_to_price``."""
    shares = F.col("balance.shares")
    equity = finite_or_null("balance.equity")
    return (
        with_point_in_time_report(closes, reports, "balance", *report_cols)
        .withColumn("market_cap", F.when(shares > 0, F.col("close") * shares))
        .withColumn("book_to_price", F.try_divide(equity, "market_cap"))
        .drop("balance")
    )


def announcement_returns(
    returns: DataFrame, reports: DataFrame, n: int = 5, max_days: int = 30
) -> DataFrame:
    """Sum excess returns over the market around each period's first announcement.

    ``excess_before`` covers the last ``n`` returns up to and including the announcement date, and
    ``excess_after`` the next ``n``. Each is null unless all of its returns fall within ``max_days``
    calendar days of the announcement.
    """
    excess_return = F.col("daily_return") - F.col("market_return")
    histories = pack_series(
        with_market_return(returns).withColumn("excess", excess_return), "excess"
    )
    reports_by_period = reports.filter(F.isnotnull("announced_on")).groupBy(
        *PERIOD_KEYS
    )
    events = reports_by_period.agg(F.min("announced_on").alias("announced_on"))
    announced_on = F.col("announced_on")
    n_known = F.col("n_known")

    def sum_excess_returns(indexes: list[Column]) -> Column:
        """Sum excess returns at ``indexes``; the last must be farthest from the announcement."""
        distance_days = F.abs(
            F.datediff(F.get("trade_date", indexes[-1]), announced_on)
        )
        return F.when(
            distance_days <= max_days, sum(F.get("excess", index) for index in indexes)
        )

    return (
        events.join(histories, "symbol", "left")
        .withColumn(
            "n_known", F.size(F.filter("trade_date", lambda day: day <= announced_on))
        )
        .select(
            *PERIOD_KEYS,
            announced_on,
            sum_excess_returns([n_known - 1 - i for i in range(n)]).alias(
                "excess_before"
            ),
            sum_excess_returns([n_known + i for i in range(n)]).alias("excess_after"),
        )
    )

"""Jobs that fit statistical models to adjusted prices and save the results for downstream use."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market.autoregression import fit_autoregressions, forecast_closes
from tickloom.market.calendar import tradable_prices
from tickloom.market.factor_model import build_factor_samples, fit_factor_model
from tickloom.market.prices import daily_closes
from tickloom.sources.catalog import read_raw
from tickloom.sources.files import write_and_read_back, write_table


def _load_tradable_prices(
    spark: SparkSession, prices: str, actions: str, calendar: str
) -> DataFrame:
    return tradable_prices(
        daily_closes(read_raw(spark, prices, "daily_prices")),
        read_raw(spark, actions, "corporate_actions"),
        read_raw(spark, calendar, "trade_calendar"),
    )


def forecast_each_stock(
    spark: SparkSession,
    prices: str,
    actions: str,
    calendar: str,
    output: str,
    horizon: int = 10,
) -> DataFrame:
    """Fit an autoregressive model per stock and forecast closes with 95% prediction intervals.

    Models are written to ``output/models``, then read back to produce ``output/forecasts``.
    """
    fitted = fit_autoregressions(
        _load_tradable_prices(spark, prices, actions, calendar)
    )
    models = write_and_read_back(fitted, f"{output}/models")
    return write_and_read_back(forecast_closes(models, horizon), f"{output}/forecasts")


def build_factor_model(
    spark: SparkSession,
    prices: str,
    actions: str,
    calendar: str,
    reports: str,
    instruments: str,
    output: str,
) -> DataFrame:
    """Decompose daily stock returns into size, value, momentum, sector and residual components.

    Write ``exposures`` (including residuals), ``sector_returns`` and ``factor_returns`` under
    ``output``, and return the factor returns.
    """
    samples = build_factor_samples(
        _load_tradable_prices(spark, prices, actions, calendar),
        read_raw(spark, reports, "financial_reports"),
        read_raw(spark, instruments, "instruments"),
    )
    model = fit_factor_model(samples)
    write_table(model.residuals, f"{output}/exposures")
    write_table(model.sector_returns, f"{output}/sector_returns")
    return write_and_read_back(model.factor_returns, f"{output}/factor_returns")

"""Find each day's driest hours for running and cheapest hours for electricity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    format_string,
    lit,
    minute,
    sort_array,
    struct,
)

from daymart.functions.clock import HOUR, date_of, floor_timestamp, to_local
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import earliest_per_key, latest_per_key
from daymart.operators.quantiles import nearest_rank
from daymart.operators.timelines import aggregate_sliding_windows
from daymart.schemas import DAY_KEY, HOUR_KEY, VERSION_ORDER
from daymart.settings import DAYLIGHT_HOURS, DEFAULT_LIMITS, RAIN_RANGE, Limits

WINDOW_HOURS = 2

# Locations with the same key have identical prices and local days, so results are computed once.
_MARKET_KEY = ("price_zone", "timezone")


def find_best_run_window(
    hourly: DataFrame, window_hours: int = WINDOW_HOURS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the driest daylight window within running temperature limits per location and day."""
    precip_prob = coalesce("precipitation_prob", lit(0))
    eligible_hours = (
        latest_per_key(hourly, HOUR_KEY, VERSION_ORDER)
        .filter(col("valid_at") == floor_timestamp("valid_at", HOUR))
        .filter(F.hour("valid_at").isin(*DAYLIGHT_HOURS))
        .filter(
            col("temperature_c").between(limits.min_run_temp_c, limits.max_run_temp_c)
        )
        .filter(RAIN_RANGE.holds(precip_prob))
        .withColumns(
            {"valid_date": date_of("valid_at"), "window_start": col("valid_at")}
        )
    )
    aggregates = {
        "precip_prob_max": F.max(precip_prob),
        "temp_avg_c": avg("temperature_c"),
    }
    windows = aggregate_sliding_windows(
        eligible_hours, DAY_KEY, "window_start", HOUR, window_hours, **aggregates
    )
    return earliest_per_key(windows, DAY_KEY, ["precip_prob_max", "window_start"])


def find_cheapest_power_window(
    prices: DataFrame, locations: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the consecutive hours with the lowest electricity cost per location and local day."""
    group_keys = [*_MARKET_KEY, "local_date"]
    local_prices = _get_latest_local_prices(prices, locations)
    total_price = F.sum("price_per_mwh")
    windows = aggregate_sliding_windows(
        local_prices, group_keys, "starts_at", HOUR, window_hours, total=total_price
    )
    cheapest_windows = earliest_per_key(
        windows, group_keys, ["total", "starts_at"]
    ).select(
        *group_keys,
        col("starts_at").alias("starts_at_utc"),
        to_local("starts_at").alias("starts_at_local"),
        (col("total") / window_hours).cast("decimal(12,3)").alias("avg_price"),
    )
    location_markets = locations.select("location_name", *_MARKET_KEY)
    return skew_aware_join(
        location_markets, cheapest_windows, _MARKET_KEY, "inner"
    ).drop(*_MARKET_KEY)


def find_cheap_power_hours(
    prices: DataFrame,
    locations: DataFrame,
    profiles: DataFrame,
    defaults: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the hours priced at or below each user's percentile threshold, per local day.

    Each day's roughly 24 prices are ranked once per market and percentile rather than per user.
    """
    join_keys = [*_MARKET_KEY, "percent"]
    users = skew_aware_join(profiles, locations, ["location_name"], "inner").select(
        "user_id",
        *_MARKET_KEY,
        defaults.per_person().cheap_power_percentile.alias("percent"),
    )
    local_time = to_local("starts_at")
    label = format_string("%02d:%02d", F.hour(local_time), minute(local_time)).alias(
        "label"
    )
    hourly_prices = sort_array(
        collect_list(struct("starts_at", "price_per_mwh", label))
    )
    prices_by_day = (
        _get_latest_local_prices(prices, locations)
        .groupBy(*_MARKET_KEY, "local_date")
        .agg(hourly_prices.alias("day"))
    )
    price_count = array_size("day").cast("long")
    rank = nearest_rank(col("percent"), price_count).cast("int")
    cheap_hours = (
        prices_by_day.join(users.select(*join_keys).distinct(), list(_MARKET_KEY))
        .withColumn("price_limit", element_at(sort_array("day.price_per_mwh"), rank))
        .withColumn(
            "cheap",
            F.filter("day", lambda hour: hour.price_per_mwh <= col("price_limit")),
        )
        .select(
            *join_keys,
            "local_date",
            price_count.alias("priced_hours"),
            "price_limit",
            array_size("cheap").cast("long").alias("cheap_hours"),
            array_join("cheap.label", ",").alias("cheap_starts"),
        )
    )
    return skew_aware_join(users, cheap_hours, join_keys, "inner").drop(*join_keys)


def _get_latest_local_prices(prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each hour's latest price, with its local date in every time zone of its price zone."""
    latest_prices = latest_per_key(
        prices, ["price_zone", "starts_at"], ["published_at"]
    )
    non_null_prices = latest_prices.filter(col("price_per_mwh").isNotNull())
    market_prices = skew_aware_join(
        non_null_prices,
        locations.select(*_MARKET_KEY).distinct(),
        ["price_zone"],
        "inner",
    )
    return market_prices.withColumn("local_date", date_of(to_local("starts_at")))

"""Business rules as column expressions: hourly data quality checks and daily activity verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from daymart.functions.decimals import format_one_decimal
from daymart.settings import (
    DEFAULT_LIMITS,
    RAIN_RANGE,
    TEMPERATURE_RANGE,
    WIND_RANGE,
    Limits,
)


def any_of(conditions: Sequence[Column]) -> Column:
    """Check whether any condition is true, treating null as false."""
    return coalesce(reduce(or_, conditions), lit(False))


def range_problems() -> dict[str, Column]:
    """Return the failure condition of each hourly range check. Only temperature is required."""
    return {
        "temperature_null": col("temperature_c").isNull(),
        "temperature_range": ~TEMPERATURE_RANGE.holds("temperature_c"),
        "rain_range": ~RAIN_RANGE.holds("precipitation_prob"),
        "wind_negative": ~WIND_RANGE.holds("wind_speed_kmh"),
    }


def out_of_range() -> Column:
    """Check whether an hourly row has any of the ``range_problems``. Never returns null."""
    return any_of(list(range_problems().values()))


def freshness_grade(
    age: Column, warn_after: float | Column, error_after: float | Column
) -> Column:
    """Grade freshness as 'pass', 'warn' or 'error'.

    An age equal to a threshold does not breach it. A null age is an error.
    """
    return (
        when(age.isNull() | (age > error_after), "error")
        .when(age > warn_after, "warn")
        .otherwise("pass")
    )


@dataclass(frozen=True)
class VetoRule:
    """A condition that forces a "no" verdict, with a message explaining why."""

    name: str
    applies: Column
    reason: Column


@dataclass(frozen=True)
class Verdict:
    """A yes/no decision for a mart row. The answer is yes unless a veto rule applies."""

    name: str
    question: str
    objections: Sequence[VetoRule]
    reassurance: Column

    @property
    def answer(self) -> Column:
        """True if no veto rule applies. Never null: missing data does not trigger a veto."""
        return ~any_of([rule.applies for rule in self.objections])

    @property
    def reasons(self) -> Column:
        """The messages of all triggered veto rules, or the supporting metrics for a yes."""
        veto_reasons = [when(rule.applies, rule.reason) for rule in self.objections]
        return when(self.answer, self.reassurance).otherwise(
            concat_ws("; ", *veto_reasons)
        )

    @property
    def line(self) -> Column:
        """The answer, question and reasons, formatted as an aligned line for the brief."""
        label = when(self.answer, "YES").otherwise("NO")
        return format_string("%-4s %-22s %s", label, lit(self.question), self.reasons)


def bike_verdict(limits: Limits = DEFAULT_LIMITS) -> Verdict:
    """Build the bike verdict: yes unless commute-hour rain probability or wind is too high."""
    rain = coalesce("commute_precip_prob_max", lit(0))
    wind = coalesce("commute_wind_max_kmh", lit(0.0))
    wind_text = _concat_text(format_one_decimal(wind), " km/h")
    too_wet = rain > limits.max_bike_precip_prob
    too_windy = wind > limits.max_bike_wind_kmh
    veto_rules = [
        VetoRule("too_wet", too_wet, _concat_text(rain, "% rain at commute time")),
        VetoRule("too_windy", too_windy, _concat_text("gusts to ", wind_text)),
    ]
    return Verdict(
        "bike",
        "bike to work?",
        veto_rules,
        _concat_text(rain, "% rain, wind ", wind_text),
    )


def bike_verdict_with_air(limits: Limits = DEFAULT_LIMITS) -> Verdict:
    """Extend ``bike_verdict`` with a commute-hour AQI veto. Requires air quality facts in the mart."""
    verdict = bike_verdict(limits)
    aqi = col("commute_aqi_max")
    aqi_rule = VetoRule(
        "bad_air", aqi > limits.max_bike_aqi, _concat_text("air quality index ", aqi)
    )
    return replace(verdict, objections=[*verdict.objections, aqi_rule])


def run_verdict(limits: Limits = DEFAULT_LIMITS) -> Verdict:
    """Build the running verdict: yes unless the daylight hours are too cold or too hot.

    Rain probability is informational and does not affect the answer.
    """
    mean_temp = col("daylight_temp_avg_c")
    rain = coalesce("daylight_precip_prob_max", lit(0))
    temp_text = _concat_text(format_one_decimal(mean_temp), "°C")
    veto_rules = [
        VetoRule(
            "too_cold",
            mean_temp < limits.min_run_temp_c,
            _concat_text("only ", temp_text),
        ),
        VetoRule(
            "too_hot",
            mean_temp > limits.max_run_temp_c,
            _concat_text(temp_text, " is brutal"),
        ),
    ]
    return Verdict(
        "run", "run outside?", veto_rules, _concat_text(temp_text, ", ", rain, "% rain")
    )


def daily_verdicts(limits: Limits = DEFAULT_LIMITS) -> list[Verdict]:
    """Return the verdicts evaluated in the daily refresh."""
    return [bike_verdict(limits), run_verdict(limits)]


def verdict_columns(verdicts: Sequence[Verdict]) -> dict[str, Column]:
    """Return the ``<name>_answer`` and ``<name>_reasons`` columns for each verdict."""
    columns = {}
    for verdict in verdicts:
        columns[f"{verdict.name}_answer"] = verdict.answer
        columns[f"{verdict.name}_reasons"] = verdict.reasons
    return columns


def _concat_text(*parts: str | Column) -> Column:
    return concat(*[lit(part).cast("string") for part in parts])

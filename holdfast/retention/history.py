"""Point-in-time churn scores, segment migrations, projections and backtests.

Any number of as-of dates can be scored in a single pass over orders and events: each row is
assigned to the first as-of date that includes it, and running totals are computed from there.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.clock import to_date, moment
from holdfast.functions.exact import (
    amount_mean,
    amount_sum,
    amount_sum_or_zero,
    from_hundredths,
    hundredths,
    to_cents,
)
from holdfast.operators.joins import union_all
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records, small_table
from holdfast.warehouse.features import (
    build_features,
    filter_completed_orders,
    counted,
    days_before,
    find_snapshot_date,
)
from holdfast.warehouse.layers import Warehouse
from holdfast.warehouse.rules import FACTORS, SEGMENTS
from holdfast.warehouse.scoring import (
    exact_bounds_by_group,
    exact_bounds,
    is_buyer,
    with_scores,
)

HISTORY_MONTHS = 12
PROJECTION_MONTHS = 12
UNSCORED = "Unscored"
HISTORY_COLUMNS = (
    "as_of_date",
    "user_id",
    *(factor.feature for factor in FACTORS),
    "churn_score",
    "segment",
)

# Sentinel as-of date that includes all rows, even those with null timestamps, like current scores.
_MAX_DATE = date.max

# A customer who does not order for this long has lapsed.
LAPSE_HORIZON = timedelta(days=180)


def month_ends_before(day: date | None) -> list[date]:
    """Return the last ``HISTORY_MONTHS`` month ends before the month of ``day``, oldest first."""
    month_ends = []
    while day and len(month_ends) < HISTORY_MONTHS:
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.insert(0, day)
    return month_ends


def is_on_or_before(timestamp_col: str, day: date | None) -> Column:
    """Check whether a timestamp is on or before ``day``. Always false if ``day`` is None."""
    if day == _MAX_DATE:
        return lit(True)
    return col(timestamp_col) < moment(day + timedelta(days=1)) if day else lit(False)


def scores_as_of(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time scores for each ``as_of_date`` in ``dates``, which must be ascending.

    Each date has its own snapshot date and bounds. Orders and events with null timestamps are
    excluded, except for ``_MAX_DATE``.
    """
    spans, snapshots = run_concurrently(
        warehouse.spark,
        lambda: materialize(_totals_by_span(warehouse, dates)),
        lambda: _snapshot_dates(warehouse.orders, dates),
    )
    buyers = (
        spans.withColumn("period", explode(sequence("first_period", "last_period")))
        .withColumn(
            "recency_days",
            days_before(_value_for_period(snapshots, "date"), "last_order_date"),
        )
        .where(is_buyer())
    )
    period_bounds = exact_bounds_by_group(buyers, ["period"])
    bounds = {
        factor.bound: _value_for_period(
            [period_bounds.get((factor.bound, p)) for p in range(len(dates))], "long"
        )
        for factor in FACTORS
    }
    return with_scores(
        buyers.withColumn("as_of_date", _value_for_period(dates, "date")), bounds
    )


def _value_for_period(values: Sequence, data_type: str) -> Column:
    return get(array(*map(lit, values)).cast(f"array<{data_type}>"), "period")


def _period_index(timestamp_col: str, dates: Sequence[date]) -> Column:
    """Return the index of the first as-of date that includes the row."""
    matches = [
        when(is_on_or_before(timestamp_col, day), index)
        for index, day in enumerate(dates)
    ]
    return coalesce(*matches, lit(len(dates))).alias("period")


def _snapshot_dates(orders: Records, dates: Sequence[date]) -> list[date | None]:
    max_dates = [
        F.max(when(is_on_or_before("created_at", day), to_date("created_at")))
        for day in dates
    ]
    return (
        list(filter_completed_orders(orders).agg(*max_dates).first()) if dates else []
    )


def _totals_by_span(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Return each buyer's running totals, with one row per range of periods with no change."""
    end_date = max(dates, default=None)
    orders = counted(
        warehouse.orders.having("user_id").where(
            is_on_or_before("created_at", end_date)
        )
    ).unique(
        "user_id",
        _period_index("created_at", dates),
        to_date("created_at").alias("day"),
        to_cents("net_amount").alias("cents"),
    )
    events = warehouse.events.having("user_id").where(
        is_on_or_before("event_ts", end_date)
    )
    period_totals = (
        union_all(orders, events.unique("user_id", _period_index("event_ts", dates)))
        .groupBy("user_id", "period")
        .agg(
            count("order_id").alias("orders"),
            count("event_id").alias("events"),
            zeroifnull(F.sum("cents")).alias("cents"),
            F.max("day").alias("day"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        period_totals.join(warehouse.users.keys(), "user_id")
        .select(
            "user_id",
            col("period").alias("first_period"),
            (lead("period", default=len(dates)).over(user_window) - 1).alias(
                "last_period"
            ),
            F.sum("orders").over(cumulative_window).alias("frequency"),
            from_hundredths(F.sum("cents").over(cumulative_window)).alias(
                "total_revenue"
            ),
            F.sum("events").over(cumulative_window).alias("total_events"),
            F.max("day").over(cumulative_window).alias("last_order_date"),
        )
        .where(col("frequency") > 0)
    )


def monthly_history(warehouse: Warehouse) -> DataFrame:
    """Return scores for the last twelve month ends, indexed by a zero-based ``period``."""
    return scores_as_of(warehouse, month_ends_before(warehouse.snapshot_date))


def migrations(history: DataFrame) -> DataFrame:
    """Aggregate users and revenue in ``monthly_history`` by month end and segment transition."""
    period = col("period")
    segment = col("segment")
    user_window = Window.partitionBy("user_id").orderBy(period)
    was_scored = lag(period).over(user_window) == period - 1
    prev_segment = when(was_scored, lag(segment).over(user_window)).otherwise(UNSCORED)
    segment_totals = (
        history.select(
            "as_of_date",
            period,
            segment,
            "total_revenue",
            prev_segment.alias("earlier"),
            lead(period).over(user_window).eqNullSafe(period + 1).alias("scored_next"),
        )
        .groupBy("as_of_date", period, "earlier", segment, "scored_next")
        .agg(count("*").alias("users"), F.sum(to_cents("total_revenue")).alias("cents"))
    )

    def build_transition(
        day: Column, source: Column, target: Column, cents: Column
    ) -> Column:
        names = ("as_of_date", "from_segment", "to_segment", "cents")
        values = (day, source, target, cents)
        return struct(
            *[value.alias(name) for name, value in zip(names, values, strict=True)]
        )

    as_of = col("as_of_date")
    inflow = when(
        period > 0, build_transition(as_of, col("earlier"), segment, col("cents"))
    )
    outflow = when(
        ~col("scored_next") & (period < HISTORY_MONTHS - 1),
        build_transition(
            last_day(as_of + 1), segment, lit(UNSCORED), lit(0).cast("long")
        ),
    )
    source_window = Window.partitionBy("as_of_date", "from_segment")
    return (
        segment_totals.select("users", inline(array_compact(array(inflow, outflow))))
        .groupBy("as_of_date", "from_segment", "to_segment")
        .agg(
            F.sum("users").alias("user_count"),
            amount_sum("cents").alias("total_revenue"),
        )
        .withColumn(
            "share_of_from", col("user_count") / F.sum("user_count").over(source_window)
        )
    )


def project_segments(warehouse: Warehouse) -> DataFrame:
    """Project current segment sizes forward using pooled monthly transition probabilities.

    Spark aggregates the data to a 4x4 transition matrix and four segment sizes; the projection
    itself runs on the driver.
    """
    dates = month_ends_before(warehouse.snapshot_date)
    scores = scores_as_of(warehouse, [*dates, _MAX_DATE])
    is_current = col("period") == len(dates)
    pooled_counts, current_counts = run_concurrently(
        warehouse.spark,
        lambda: (
            migrations(scores.where(~is_current))
            .where(
                col("from_segment").isin(*SEGMENTS) & col("to_segment").isin(*SEGMENTS)
            )
            .groupBy("from_segment", "to_segment")
            .sum("user_count")
            .collect()
        ),
        lambda: scores.where(is_current).groupBy("segment").count().collect(),
    )
    transitions = {
        segment: Counter(
            {dst: n for src, dst, n in pooled_counts if src == segment} or {segment: 1}
        )
        for segment in SEGMENTS
    }
    sizes = {
        segment: float(dict(current_counts).get(segment, 0)) for segment in SEGMENTS
    }
    rows = []
    for months_ahead in range(PROJECTION_MONTHS + 1):
        rows += [(months_ahead, segment, size) for segment, size in sizes.items()]
        sizes = {
            dst: sum(
                size * transitions[src][dst] / transitions[src].total()
                for src, size in sizes.items()
            )
            for dst in SEGMENTS
        }
    schema = "months_ahead int, segment string, expected_users double"
    return small_table(warehouse.spark, rows, schema)


def backtest_cutoff(warehouse: Warehouse) -> date | None:
    """Return the latest date that is followed by a fully observed lapse horizon."""
    return warehouse.snapshot_date and warehouse.snapshot_date - LAPSE_HORIZON


def build_backtest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Build buyer features at the backtest cutoff, labeled with ``lapsed`` and ``later_cents``."""
    cutoff = backtest_cutoff(warehouse)
    orders = warehouse.orders.where(is_on_or_before("created_at", cutoff))
    events = warehouse.events.where(is_on_or_before("event_ts", cutoff))
    cutoff_features = build_features(
        warehouse.users, orders, events, find_snapshot_date(orders)
    )

    in_horizon = ~is_on_or_before("created_at", cutoff) & is_on_or_before(
        "created_at", warehouse.snapshot_date
    )
    outcomes = (
        counted(warehouse.orders.having("user_id").where(in_horizon))
        .unique("user_id", to_cents("net_amount").alias("cents"))
        .groupBy("user_id")
        .agg(F.sum("cents").alias("later_cents"), lit(False).alias("lapsed"))
    )
    return (
        cutoff_features.where(is_buyer())
        .select("user_id", *(factor.feature for factor in FACTORS))
        .join(outcomes, "user_id", "left")
        .fillna({"later_cents": 0, "lapsed": True})
    )


def scored_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return ``build_backtest_outcomes`` with each buyer's scores as of the cutoff."""
    buyers = materialize(build_backtest_outcomes(warehouse))
    return with_scores(buyers, exact_bounds(buyers))


def backtest(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``scored_outcomes`` into lapse rate and pre- and post-cutoff revenue by segment."""
    return outcomes.groupBy("segment").agg(
        count("*").alias("user_count"),
        count_if("lapsed").alias("lapsed_users"),
        (count_if("lapsed") / count("*")).alias("lapse_rate"),
        amount_mean(hundredths("churn_score")).alias("avg_churn_score"),
        amount_sum(to_cents("total_revenue")).alias("earlier_revenue"),
        amount_sum_or_zero("later_cents").alias("later_revenue"),
    )

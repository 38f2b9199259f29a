"""Root cause analysis that attributes anomalies to databases, fingerprints, tables and locks.

An incident is an hour of anomalous volume or tail latency, or an error episode in one database.
Each candidate cause's metric during the incident is compared with a baseline from the preceding
24 hours:

* volume: its query count, compared with its hourly mean;
* latency: its queries slower than the median hourly p95, compared with its baseline slow rate;
* errors: its failures, compared with its baseline failure rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.clock import hour_index, hour_start
from holdfast.monitoring.anomalies import (
    BASELINE_HOURS,
    find_error_episodes,
    detect_latency_anomalies,
    detect_volume_anomalies,
)
from holdfast.monitoring.bottlenecks import referenced_tables
from holdfast.monitoring.contention import lock_chains
from holdfast.monitoring.hourly import (
    has_failed,
    hourly_latency,
    hourly_volume,
    started_hour,
)
from holdfast.operators.joins import lookup_join, union_all
from holdfast.operators.running import with_row_numbers
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Records

_INCIDENT_COLUMNS = ("anomaly_type", "scope", "first_hour", "last_hour", "rise")
_COLUMNS_USED = (
    "started_at",
    "db_name",
    "connection_id",
    "fingerprint",
    "table_names",
    "latency_ms",
    "error_code",
    "blocked_by",
)


def explain_incidents(log: Records) -> DataFrame:
    """Rank candidate causes per incident and cause type, largest deviation from baseline first.

    Only candidates that changed in the incident's direction are included. ``share_of_change`` is
    a candidate's delta as a share of the total delta of all such fingerprints. A lock is
    identified by its root blocker's fingerprint. An incident with no candidates keeps one row
    with a null cause.
    """
    if log.has_copies:
        log = Records(
            materialize(log.unique(*_COLUMNS_USED)), log.key, has_copies=False
        )
    latency_scores, other_incidents, chains = run_concurrently(
        log.frame.sparkSession,
        lambda: materialize(detect_latency_anomalies(hourly_latency(log))),
        lambda: materialize(union_all(_volume_incidents(log), _error_incidents(log))),
        lambda: lock_chains(log),
    )
    is_increase = col("p95_latency_ms") > col("median_p95_ms")
    incidents = union_all(
        other_incidents, _flagged_hours(latency_scores, "latency", is_increase)
    )
    baseline_p95 = latency_scores.agg(F.max("median_p95_ms")).first()[0]
    deltas = materialize(
        _candidate_deltas(
            incidents, _hourly_candidate_activity(log, chains, baseline_p95)
        )
    )

    incident_totals = (
        deltas.where(col("cause_type") == "statement")
        .groupBy(*_INCIDENT_COLUMNS)
        .agg(F.sum("moved").alias("all_moved"))
    )
    return (
        incidents.join(_rank_candidate_causes(deltas), list(_INCIDENT_COLUMNS), "left")
        .join(incident_totals, list(_INCIDENT_COLUMNS), "left")
        .select(
            "anomaly_type",
            when(col("rise"), "rise").otherwise("fall").alias("direction"),
            "scope.db_name",
            hour_start("first_hour").alias("incident_start"),
            hour_start(col("last_hour") + 1).alias("incident_end"),
            "cause_type",
            "cause_rank",
            "cause",
            "observed",
            "expected",
            (col("moved") / greatest("all_moved", "moved")).alias("share_of_change"),
        )
    )


def _rank_candidate_causes(deltas: DataFrame) -> DataFrame:
    """Rank candidates with a distributed global sort, since one incident may have millions."""
    group_key = struct(*_INCIDENT_COLUMNS, "cause_type")
    sort_order = [asc("list"), desc("moved"), asc("cause")]
    numbered = with_row_numbers(
        deltas.withColumn("list", group_key), sort_order, place=[]
    )
    group_offsets = materialize(
        numbered.groupBy("list").agg(F.min("place").alias("head"))
    )
    rank = (col("place") - col("head") + 1).alias("cause_rank")
    return lookup_join(numbered, group_offsets, ["list"]).select(*deltas.columns, rank)


def _scope(db_name: Column | None = None) -> Column:
    """Build the scope for one database (its name may be null), or for the whole log by default."""
    whole_log = lit(db_name is None).alias("whole_log")
    return struct(whole_log, lit(db_name).cast("string").alias("db_name"))


def _flagged_hours(
    scores: DataFrame, anomaly_type: str, is_increase: Column
) -> DataFrame:
    hour = hour_index("hour_start")
    flagged = scores.where("is_anomaly").select(
        lit(anomaly_type), _scope(), hour, hour, is_increase
    )
    return flagged.toDF(*_INCIDENT_COLUMNS)


def _volume_incidents(log: Records) -> DataFrame:
    is_increase = col("query_count") > col("baseline_mean")
    return _flagged_hours(
        detect_volume_anomalies(hourly_volume(log)), "volume", is_increase
    )


def _error_incidents(log: Records) -> DataFrame:
    bounds = (hour_index("episode_start"), hour_index("episode_end") - 1)
    episodes = find_error_episodes(log).select(
        lit("errors"), _scope(col("db_name")), *bounds, lit(True)
    )
    return episodes.toDF(*_INCIDENT_COLUMNS)


def _hourly_candidate_activity(
    log: Records, chains: DataFrame, baseline_p95: float | None
) -> DataFrame:
    """Return query, slow query and failure counts by hour, scope and candidate cause."""
    locks = chains.select(
        "query_id", coalesce("root_fingerprint", "outcome").alias("lock")
    )
    counts = (
        log.having("started_at")
        .frame.join(locks, "query_id", "left")
        .groupBy(started_hour(), "db_name", "fingerprint", "table_names", "lock")
        .agg(
            count("*").alias("queries"),
            count_if(col("latency_ms") > lit(baseline_p95)).alias("slow"),
            count_if(has_failed()).alias("failures"),
        )
    )
    candidates_by_type = create_map(
        *(lit("database"), array("db_name")),
        *(lit("statement"), array("fingerprint")),
        *(lit("table"), referenced_tables()),
        *(lit("lock"), array_compact(array("lock"))),
    )
    return (
        counts.select("*", explode(candidates_by_type).alias("cause_type", "causes"))
        .withColumn("cause", explode("causes"))
        .withColumn("scope", explode(array(_scope(), _scope(col("db_name")))))
    )


def _candidate_deltas(incidents: DataFrame, activity: DataFrame) -> DataFrame:
    """Return candidates that changed in an incident's direction, with the delta in ``moved``."""
    hour_range = sequence(col("first_hour") - BASELINE_HOURS, "last_hour")
    hours = incidents.withColumn("hour", explode(hour_range))
    is_volume, is_latency = (
        col("anomaly_type") == name for name in ("volume", "latency")
    )
    metric = (
        when(is_volume, col("queries"))
        .when(is_latency, col("slow"))
        .otherwise(col("failures"))
    )

    def sum_period(value: Column, *, incident: bool) -> Column:
        in_period = (col("hour") >= col("first_hour")) == incident
        return F.sum(when(in_period, value).otherwise(0))

    # Only blocked queries count towards a lock, so a higher count is itself the signal.
    # Scale lock baselines by duration rather than by query count.
    scale_by_duration = is_volume | (col("cause_type") == "lock")
    scale = when(
        scale_by_duration, (col("last_hour") - col("first_hour") + 1) / BASELINE_HOURS
    ).otherwise(
        try_divide(
            sum_period(col("queries"), incident=True),
            sum_period(col("queries"), incident=False),
        )
    )
    delta = col("observed") - col("expected")
    return (
        lookup_join(activity, hours, ["scope", "hour"])
        .groupBy(*_INCIDENT_COLUMNS, "cause_type", "cause")
        .agg(
            sum_period(metric, incident=True).alias("observed"),
            zeroifnull(sum_period(metric, incident=False) * scale).alias("expected"),
        )
        .withColumn("moved", when(col("rise"), delta).otherwise(-delta))
        .where(col("moved") > 0)
    )

"""Access to the warehouse layers used by reports, from clean tables to ranked revenue at risk."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.session import run_concurrently
from holdfast.sources.schemas import EVENTS, ORDERS, USERS, Table
from holdfast.sources.scratch import materialize
from holdfast.sources.store import Snapshot, Store
from holdfast.sources.tables import Records
from holdfast.warehouse import features, rules
from holdfast.warehouse.cleaning import read_clean, read_export
from holdfast.warehouse.revenue import with_ranks, with_risk
from holdfast.warehouse.scoring import Bounds, exact_bounds, is_buyer, with_scores

LAYERS = FEATURES, SCORES, RISKS = "user_features", "churn_scores", "revenue_at_risk"
VIP_RANKS = "vip_ranks"

# Metadata committed with a layer: the state of the features' source tables, and the score bounds.
SOURCES_NOTE = "feature_sources"
BOUNDS_NOTE = "score_bounds"
_LAYER_METADATA_KEYS = {FEATURES: SOURCES_NOTE, SCORES: BOUNDS_NOTE}

# No score or report needs these features, and they are the most expensive to compute.
_EVENT_DETAILS = ("total_sessions", "total_time_sec", *rules.EVENT_FEATURES)


def invalidate_layer(tables: Snapshot, layer: str) -> None:
    """Invalidate a layer and everything downstream, so stale and fresh data are never mixed."""
    tables.forget(VIP_RANKS)
    tables.views.clear()
    for name in LAYERS[LAYERS.index(layer) :]:
        tables.forget(name)
        tables.notes.pop(_LAYER_METADATA_KEYS.get(name), None)


class Warehouse:
    """Warehouse layers, read from ``snapshot`` if stored and otherwise computed on first use.

    The same report can therefore run on a directory of raw exports or on a built warehouse, where
    it reads orders and events only if it needs them.
    """

    def __init__(self, snapshot: Snapshot, exports_dir: str | None = None):
        self.spark = snapshot.spark
        self._stored = snapshot
        self._exports_dir = exports_dir or snapshot.root

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rebuilding: str | None = None
    ) -> "Warehouse":
        """Open the warehouse in ``data_dir``, falling back to the raw exports in that directory.

        The ``rebuilding`` layer and all downstream layers are recomputed even if they are stored.
        """
        snapshot = Store(spark, data_dir).snapshot()
        if rebuilding:
            invalidate_layer(snapshot, rebuilding)
        return cls(snapshot)

    @classmethod
    def of_exports(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse from the raw exports in ``data_dir``, ignoring any stored tables."""
        return cls(Store(spark).snapshot(), data_dir)

    def _records(self, table: Table) -> Records:
        if self._stored.has(table.clean_name):
            return read_clean(self._stored, table)
        return read_export(self.spark, self._exports_dir, table)

    @cached_property
    def users(self) -> Records:
        return self._records(USERS)

    @cached_property
    def orders(self) -> Records:
        return self._records(ORDERS)

    @cached_property
    def events(self) -> Records:
        return self._records(EVENTS)

    @cached_property
    def snapshot_date(self) -> date | None:
        return features.find_snapshot_date(self.orders)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, with one row per user. Recomputed on every action unless stored."""
        if self._stored.has(FEATURES):
            return self._stored.read(FEATURES)
        users, events, snapshot_date = run_concurrently(
            self.spark,
            lambda: self.users,
            lambda: self.events,
            lambda: self.snapshot_date,
        )
        return features.build_features(users, self.orders, events, snapshot_date)

    def feature_table(self, *columns: str) -> DataFrame:
        """Return the given feature columns, backed by materialized data for cheap repeated reads."""
        if self._stored.has(FEATURES):
            return self.features.select(*columns)
        users, orders, events = run_concurrently(
            self.spark, lambda: self.users, lambda: self.orders, lambda: self.events
        )

        def materialize_totals() -> DataFrame:
            order_features = features.order_totals(orders)
            event_features = features.event_totals(events)
            required_columns = dict.fromkeys(
                features.DAY_COUNTS.get(name, name) for name in columns
            )
            return materialize(
                features.user_totals(users, order_features, event_features).select(
                    *required_columns
                )
            )

        totals, snapshot_date = run_concurrently(
            self.spark, materialize_totals, lambda: self.snapshot_date
        )
        return features.with_day_counts(totals, snapshot_date).select(*columns)

    @cached_property
    def profiles(self) -> DataFrame:
        """The features used by scores and reports, materialized for cheap repeated reads."""
        return self.feature_table(
            *[c for c in features.FEATURE_COLUMNS if c not in _EVENT_DETAILS]
        )

    @cached_property
    def buyers(self) -> DataFrame:
        """The profiles eligible for scoring."""
        return self.profiles.where(is_buyer())

    @cached_property
    def bounds(self) -> Bounds:
        if BOUNDS_NOTE in self._stored.notes:
            return self._stored.notes[BOUNDS_NOTE]
        return exact_bounds(self.buyers)

    @cached_property
    def scores(self) -> DataFrame:
        """The buyers with their scores. Recomputing scores is cheaper than joining stored ones."""
        return with_scores(self.buyers, self.bounds)

    @cached_property
    def risks(self) -> DataFrame:
        """The scored buyers with revenue at risk, tier and action, but without ranks."""
        return with_risk(self.scores)

    @cached_property
    def ranked_risks(self) -> DataFrame:
        """The revenue-at-risk table."""
        return (
            self._stored.read(RISKS)
            if self._stored.has(RISKS)
            else with_ranks(self.risks)
        )

    def leading_risks(self, condition: Column, limit: int) -> DataFrame:
        """Return the top of ``ranked_risks``, covering at least ``limit`` rows matching ``condition``.

        Lower-ranked rows cannot affect higher ranks, so a top-N list need not sort all customers.
        """
        if self._stored.has(RISKS):
            return self.ranked_risks
        revenue = col("revenue_at_risk")
        top_rows = (
            self.risks.where(condition)
            .select(revenue)
            .orderBy(revenue.desc())
            .take(limit)
        )
        cutoff = top_rows[-1].revenue_at_risk if top_rows else None
        return with_ranks(
            self.risks if cutoff is None else self.risks.where(revenue >= cutoff)
        )

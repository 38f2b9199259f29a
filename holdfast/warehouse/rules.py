"""Business rules: qualifying orders and events, score weights and thresholds."""

from typing import NamedTuple

# Order statuses. Returned and cancelled orders count because they still show customer activity.
COMPLETED = "completed"
RETURNED = "returned"
CANCELLED = "cancelled"
COUNTED_STATUSES = (COMPLETED, RETURNED, CANCELLED)

# Event types with a dedicated feature column.
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"
EVENT_FEATURES = {
    "purchase_events": PURCHASE,
    "cart_events": ADD_TO_CART,
    "pageview_events": PAGE_VIEW,
}

# Defaults for missing values. MISSING_DAYS_SENTINEL replaces a missing day count.
UNKNOWN_EMAIL = "unknown@placeholder.com"
UNKNOWN_COUNTRY = "Unknown"
MISSING_DAYS_SENTINEL = 9999


class Factor(NamedTuple):
    """A churn score component: a feature normalized by a percentile of it across all buyers."""

    name: str
    feature: str
    bound: str
    weight_percent: int
    more_is_riskier: bool

    @property
    def score(self) -> str:
        return f"{self.name}_score"


FACTORS = (
    Factor("recency", "recency_days", "p95_recency", 40, more_is_riskier=True),
    Factor("frequency", "frequency", "p95_frequency", 25, more_is_riskier=False),
    Factor("monetary", "total_revenue", "p95_revenue", 20, more_is_riskier=False),
    Factor("activity", "total_events", "p95_events", 15, more_is_riskier=False),
)
WEIGHTS = tuple(factor.weight_percent for factor in FACTORS)
BOUND_PERCENTILE = 95

# Inclusive lower bounds for churn segments and revenue tiers. The lowest of each has no threshold.
ACTIVE = "Active"
AT_RISK = "At Risk"
HIGH_RISK = "High Risk"
CHURNED = "Churned"
SEGMENTS = (ACTIVE, AT_RISK, HIGH_RISK, CHURNED)
SEGMENT_THRESHOLDS = {CHURNED: 80, HIGH_RISK: 60, AT_RISK: 35}
TIER_THRESHOLDS = {"Platinum": 50_000, "Gold": 20_000, "Silver": 5_000}
LOWEST_TIER = "Bronze"

# Recommended action per segment. Churned customers need at least WIN_BACK_REVENUE for a win-back.
UPSELL = "Upsell"
RETAIN = "Retain"
RETAIN_URGENT = "Retain_Urgent"
WIN_BACK, IGNORE = "Win_Back", "Ignore"
SEGMENT_ACTIONS = {ACTIVE: UPSELL, AT_RISK: RETAIN, HIGH_RISK: RETAIN_URGENT}
WIN_BACK_REVENUE = 10_000

# Percentage of revenue at risk that a campaign is assumed to recover.
RECOVERY_PERCENT = 25

# Row limits and percentile cutoff for the customer lists.
ACTION_LIST_LENGTH = 100
WIN_BACK_LIST_LENGTH = 500
VIP_PERCENTILE = 85

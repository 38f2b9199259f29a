"""Build features, churn scores, revenue at risk and the five views from users, orders and events."""

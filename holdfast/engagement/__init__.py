"""Event-based engagement analytics: funnels, active users, purchase tracking, linked accounts."""

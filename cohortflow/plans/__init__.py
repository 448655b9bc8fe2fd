"""The analyses: funnel, conversion statistics, retention, revenue, value and checks."""

"""Marketplace seller monitoring on Spark: weekly scoring, escalation notices and their follow-up."""

from shopwarden.policy import Desk, Metric, Policy

__all__ = ["Desk", "Metric", "Policy"]

"""Clickstream sessions, funnels and revenue reports on Apache Spark."""

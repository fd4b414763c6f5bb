"""Shared column expressions and DataFrame helpers. All run inside the JVM."""

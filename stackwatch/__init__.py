"""Telemetry monitoring and early fault warning for electrolyser stacks, built on Apache Spark."""

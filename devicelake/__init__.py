"""Spark-native analytics for IoT device telemetry.

Devices report readings ("datapoints") on named streams.  This package ingests
raw device dumps into one datapoint table, summarises every series over a
lookback period, exports, clones and publishes time slices, and runs a set of
fleet analyses (inventory, presence, coverage quality, approximations) — all as
DataFrame transformations that Spark plans and scales.
"""

__version__ = "0.1.0"

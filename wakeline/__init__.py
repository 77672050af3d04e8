"""Vessel-trajectory and close-encounter analytics on Spark DataFrames.

Every public operator is a lazy ``DataFrame -> DataFrame`` transform built from
Spark built-in expressions, so Catalyst can prune, push down and fuse them.
"""

from wakeline.config import DetectionConfig

__all__ = ["DetectionConfig"]

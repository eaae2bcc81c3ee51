"""Playmart: a music-listening data mart on Apache Spark.

It maintains seven normalized source tables, loads them into a star schema with listener
history, and computes business metrics from either model. See the README for an overview.
"""

__version__ = "0.1.0"

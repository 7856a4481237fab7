"""Spark jobs that build profiles, panels and forecasts for city incidents and trade bars."""

__version__ = "0.1.0"

"""DataFrame -> DataFrame steps of the pipeline."""

from fleetlake.operators import aggregates, bronze, feed, reports

__all__ = ["aggregates", "bronze", "feed", "reports"]

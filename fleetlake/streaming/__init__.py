"""Structured Streaming stages and the runner that drives them."""

from fleetlake.streaming.live import current_stats, fleet_positions, live_fleet_map, live_line_hour_stats
from fleetlake.streaming.runner import run_available
from fleetlake.streaming.stages import bronze_to_silver, responses_to_topic, topic_to_bronze

__all__ = [
    "bronze_to_silver",
    "current_stats",
    "fleet_positions",
    "live_fleet_map",
    "live_line_hour_stats",
    "responses_to_topic",
    "run_available",
    "topic_to_bronze",
]

"""Structured Streaming jobs over landing raw files."""

from snapmart.streaming.monitors import LandingMonitor, Leaderboard, landing_monitor, leaderboard
from snapmart.streaming.refresh import WarehouseRefresh, run_refresh, start_refresh

__all__ = ["LandingMonitor", "Leaderboard", "WarehouseRefresh", "landing_monitor", "leaderboard", "run_refresh", "start_refresh"]

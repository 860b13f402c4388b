"""Restartable Structured Streaming jobs that update network metrics incrementally."""

from tiescope.streaming.daily import DailyModularity, DailyStrengths
from tiescope.streaming.diversity import VertexDiversity
from tiescope.streaming.edge_files import EdgeFiles
from tiescope.streaming.feeds import read_feed, watch_edge_files
from tiescope.streaming.job import StreamJob
from tiescope.streaming.replay import replay_edge_files, replay_feed
from tiescope.streaming.ties import MutualTies, TriangleClosures

__all__ = [
    "DailyModularity",
    "DailyStrengths",
    "EdgeFiles",
    "MutualTies",
    "StreamJob",
    "TriangleClosures",
    "VertexDiversity",
    "read_feed",
    "replay_edge_files",
    "replay_feed",
    "watch_edge_files",
]

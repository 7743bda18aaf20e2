"""cairn: Spark jobs for hut catalogues and vehicle GPS telemetry.

The library reads catalogue exports and broker topics, publishes and decodes
messages, finds fixes near base points, rebuilds tracks from speed and heading,
and summarises vehicles over event-time windows, in batch and as streams.
Everything runs as DataFrame / Structured Streaming plans.
"""

__version__ = "0.1.0"

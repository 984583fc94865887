"""Structured Streaming: raw history append, keyed link statistics, replay of trajectories."""

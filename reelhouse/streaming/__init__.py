"""Streaming upserts that keep the latest snapshot per key."""

"""Structured Streaming: the live job and the replay-safe tables it maintains."""

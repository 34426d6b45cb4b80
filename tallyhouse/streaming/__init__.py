"""Structured Streaming jobs. All of them keep late-arriving data and resume from their checkpoints."""

"""Structured Streaming jobs: command intake, current status, notification feeds, chat."""

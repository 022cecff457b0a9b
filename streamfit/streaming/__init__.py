"""Structured Streaming jobs: training, landing, archiving, monitoring and scoring."""

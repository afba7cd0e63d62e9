"""Incremental jobs on Structured Streaming: landing the topic, staging both
flows, enriching, and maintaining the gold tables, each run until caught up."""

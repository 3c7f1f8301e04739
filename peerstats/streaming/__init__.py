"""Incremental jobs: snapshot upserts and Structured Streaming pipelines."""

"""Structured Streaming jobs and utilities to start, stop and monitor them."""

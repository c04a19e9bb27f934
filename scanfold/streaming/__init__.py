"""Structured Streaming jobs: per-host risk counts kept up to date from delivered files."""

"""Structured Streaming jobs: continuous validation, its monitor and its outbound sink."""

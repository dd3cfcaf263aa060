"""Structured Streaming jobs that keep the fleet reports current as snapshot rows arrive."""

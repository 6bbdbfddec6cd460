"""Typed sources and sinks of the raw and mart tables."""

"""Structured Streaming jobs over a landing area that receives files over time."""

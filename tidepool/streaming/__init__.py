"""Structured Streaming forms of the operators, and helpers to run finite replays."""

"""Structured Streaming jobs: the arrival-order quality gate and the running reports.

Streams read files from a landing folder.  Every micro-batch is worked through
with ordinary DataFrame operations and writes under its own id, so a replayed
batch replaces its own output.  Business keys are remembered for 31 days of
arrival time.
"""

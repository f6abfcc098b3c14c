"""Structured Streaming jobs whose output stays correct across restarts and micro-batch replays.

Each job is a class that owns its tables. `start` takes the input stream and a `StreamConfig`, and
returns the running queries. Jobs that merge into tables do so in `absorb`, which is called for
each micro-batch and is called again for the last batch after a failure.
"""

"""Incremental jobs: streamed features, a restated index, per-day staging and a keyed lookup.

Progress lives under the session's shared checkpoint folder, so a job that
is stopped (or loses executors) resumes from its last committed step
without losing or doubling input.
"""

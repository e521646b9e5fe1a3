"""Structured Streaming jobs: files arriving in a landing folder are folded into stored tables.

Each job runs with a checkpoint folder, so a stopped run resumes where it
left off, and every batch is applied idempotently, so a batch replayed after
a failure changes nothing.
"""

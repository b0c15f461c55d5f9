"""Structured Streaming jobs. Each converges to the result of its batch equivalent, however the data arrives.

Every job resumes from its checkpoint and applies each micro-batch exactly once.
"""

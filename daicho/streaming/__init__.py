"""Structured Streaming versions of the batch jobs. Every query resumes from its checkpoint and retains late data."""

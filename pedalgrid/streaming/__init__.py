"""Structured Streaming services.

Each service stores its checkpoint, state and output in one folder and resumes from it. Each also has a companion
function taking ``(spark, data_dir)`` that replays stored tables through the service and returns the final result.
The optional ``output`` argument sets the service folder; reusing a folder resumes with the rows added since the
previous run.
"""

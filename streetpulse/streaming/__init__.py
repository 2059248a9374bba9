"""Structured Streaming jobs. Each resumes from the state in its folder, and its results are independent of batch size."""

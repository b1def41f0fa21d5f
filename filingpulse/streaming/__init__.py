"""Structured Streaming jobs. Each resumes from its checkpoint under the storage root."""

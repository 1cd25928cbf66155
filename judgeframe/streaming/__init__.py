"""Structured Streaming forms of grading and test counting.

Both queries keep their progress in a checkpoint folder, so a stopped query
restarted on the same folders resumes without losing or repeating rows.
"""

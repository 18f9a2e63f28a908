"""Continuous indexing, subscriptions and live views on Structured Streaming.

No watermarks are used: late logs are always processed, and duplicates are dropped no matter how
long after the original they arrive.
"""

"""Structured Streaming jobs: the sales fact and live reports from baskets
arriving as a stream, with progress and state kept in checkpoints."""

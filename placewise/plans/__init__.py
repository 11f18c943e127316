"""Utilities for skew-resistant, fault-tolerant query plans: checkpoints, joins, row numbering and concurrency."""

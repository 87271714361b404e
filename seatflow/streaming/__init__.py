"""Structured Streaming jobs: the booking desk (bookings and cancellations
in arrival order) and the administrator command stream."""

"""Incremental jobs: order lines landed as a stream, and monthly revenue kept
current while lines arrive (late lines for old months included)."""

"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle every value."""

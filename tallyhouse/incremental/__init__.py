"""Incremental warehouse loads that maintain stable keys and history without a full rebuild.

Every job is idempotent: rerunning it with the same loads changes nothing, so an interrupted run can be
recovered by running it again.
"""

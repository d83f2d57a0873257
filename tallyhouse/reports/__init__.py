"""Sales reports. Facts are pre-aggregated by surrogate key so that only totals are joined to the dimensions."""

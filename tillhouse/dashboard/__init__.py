"""Dashboard serving layer. All metrics are read from pre-aggregated marts without re-aggregation."""

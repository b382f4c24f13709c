"""Reconciliation checks between each layer and its upstream layer. Mismatches are reported, not raised."""

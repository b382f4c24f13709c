"""Predictive models. Each is trained only on data available before its cutoff and evaluated on later outcomes."""

"""The fourteen data marts.

Averages, percentiles and distinct counts are non-additive, so each mart stores one pre-aggregated row for every
combination of filters, including totals. Dashboards only look up rows and never re-aggregate them.
"""

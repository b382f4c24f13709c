"""KPI reports for analysts. Report percentages range from 0 to 100, whereas mart shares range from 0 to 1."""

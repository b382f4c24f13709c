"""Cross-source analyses that link sessions to orders, deliveries to NPS scores, and related customer accounts."""

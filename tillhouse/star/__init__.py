"""The star schema: ten dimension tables and six fact tables."""

"""Data quality audits that measure the impact of dirty source data on the loads."""

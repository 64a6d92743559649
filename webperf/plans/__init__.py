"""End-to-end jobs: the monthly field load and the daily audit load."""

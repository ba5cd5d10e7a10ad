"""Portfolio pipelines: purchase eligibility and pricing by customer, material and vendor."""

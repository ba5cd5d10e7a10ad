"""Portfolio feed monitoring: data contract checks, SLAs, profiling and anomaly alerts."""

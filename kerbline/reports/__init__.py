"""Reports on the stored requests: workload, problems, channels, locations and time to close."""

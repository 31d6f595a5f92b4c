"""DataFrame operators. Each processes all jobs, devices and tags at once."""

"""Sources and sinks: stored tables, landing-folder CSV scans, file manifests."""

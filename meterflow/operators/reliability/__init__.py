"""Reliability: traffic and error metrics, latency, supplier accounts, uptime probes, logs and alerts."""

"""Counters derived from recorded charges: claims, balances, quotas, rate limits and sessions."""

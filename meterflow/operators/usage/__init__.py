"""Usage log operators: filters, reports, rollups, maintenance and exports."""

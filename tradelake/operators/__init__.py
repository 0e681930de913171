"""DataFrame-to-DataFrame operators of the trade layers, reports, audits and quality checks."""

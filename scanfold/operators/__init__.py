"""DataFrame-to-DataFrame operators: scanner normalization, enrichment, summaries, ports, numbering, report shaping."""

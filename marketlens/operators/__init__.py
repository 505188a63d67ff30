"""DataFrame operators: trades, band pairs, cross-account matching, graphs, quality and quotes."""

"""Data mining on the exports: market basket analysis, entity resolution and complaint analysis."""

"""Pipeline stages and analyses: staging, enrichment, dimensions, fact, reports, checks."""

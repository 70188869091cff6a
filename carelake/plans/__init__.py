"""Table pipelines and reports built from the operators: cleansing, reports,
data quality, delivery bookkeeping, source harmonisation and approximate
aggregates."""

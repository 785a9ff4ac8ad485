"""DataFrame -> DataFrame building blocks: filters, counts, ordering, lines, nested JSON, report columns."""

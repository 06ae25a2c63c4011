"""DataFrame operators: loan schedules, export formats, daily bars, cell tables, topic models."""

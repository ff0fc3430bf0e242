"""DataFrame-to-DataFrame operators: readings, config, events, values and reports."""

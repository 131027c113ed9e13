"""DataFrame-to-DataFrame operators: joins, aggregates, rankings, quantiles,
demand tables, forecasting and request scoring."""

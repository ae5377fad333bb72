"""DataFrame-to-DataFrame operators: quality, gold tables, dashboard queries and more."""

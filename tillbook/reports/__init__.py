"""Business reports over sales, customers and the query log."""

"""Management reports built on the sales fact: trends, staffing, revenue, customers and services."""

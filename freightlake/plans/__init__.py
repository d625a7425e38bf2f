"""The shipment domain: DataFrame plans from raw tables to silver, gold and reports.

Functions take and return DataFrames. Constants named ``*_SQL`` state the same result in
plain SQL over the raw tables (views ``raw_shipments``, ``raw_ports``, ``raw_customers``,
``raw_events``, ``shipment_changes``); the test-suite runs them in DuckDB as an oracle.
"""

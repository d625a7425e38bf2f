"""Column expressions of the shipment domain. Every function returns a Column."""

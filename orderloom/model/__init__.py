"""The star schema, the customer history and the resolved category tree."""

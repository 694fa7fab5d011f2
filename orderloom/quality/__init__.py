"""Data quality reports on feed errors, cleaning outcomes and model integrity."""

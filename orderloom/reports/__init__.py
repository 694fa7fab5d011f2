"""Revenue, customer, product and change feed reports built on the star schema."""

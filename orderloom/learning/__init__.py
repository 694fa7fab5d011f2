"""Customer, order and product models, with distributed training and scoring in Spark MLlib."""

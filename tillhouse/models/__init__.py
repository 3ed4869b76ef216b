"""Models trained on the fact tables, using Spark SQL for feature engineering and MLlib for training."""

"""Model fitting, evaluation and persistence with Spark MLlib."""

"""Models trained on the rental tables. Each job takes a SparkSession and an input directory."""

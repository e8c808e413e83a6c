"""Column expressions that Spark lacks or defines differently from a relational database."""

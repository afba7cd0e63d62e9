"""Jobs over the ride tables: staging, current state, gold model, reports,
data-quality checks and models.  Each job function takes a SparkSession and
the folder holding the input tables and returns a DataFrame."""

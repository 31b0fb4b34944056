"""The jobs. Each public job takes ``(spark, root)``, where ``root`` is the
folder of landed tables, and returns its result as a DataFrame."""

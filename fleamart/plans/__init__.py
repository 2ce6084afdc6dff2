"""Composed jobs. Each public function of the form ``name(spark, folder)`` reads the
tables of a data folder and returns the job's result as a DataFrame."""

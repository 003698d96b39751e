"""Query plans.  Each public function takes ``(spark, base_dir)`` and returns a DataFrame."""

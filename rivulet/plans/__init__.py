"""Jobs: each public function takes ``(spark, root)``, reads the tables landed
under ``root`` and returns a DataFrame."""

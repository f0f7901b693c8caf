"""rivulet: marketplace warehouse, bank feed loads and classification jobs on Spark."""

"""Jobs: each function takes a SparkSession and the landing root, reads the
landed tables it needs, and returns the answer as a lazy DataFrame (load jobs
also write their table and return it read back)."""

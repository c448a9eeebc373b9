"""Named jobs. Each public function taking ``(spark, base)`` reads the input
tables under ``base`` (``<base>/<name>.parquet``) and returns a lazy DataFrame."""

"""End-to-end jobs. Each job function takes ``(spark, data_dir)``: it reads the input
tables from ``data_dir``, writes its outputs under a fresh folder in the session's
checkpoint root, and returns its result as a DataFrame (read back from disk where the
job writes one)."""

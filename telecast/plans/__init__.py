"""End-to-end jobs, one function per job taking (spark, data_dir)."""

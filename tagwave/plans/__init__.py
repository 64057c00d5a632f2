"""Jobs over a folder of tables: each reads what it needs, composes operators and,
where it publishes an output, writes it. Functions take ``(spark, data_dir)``."""

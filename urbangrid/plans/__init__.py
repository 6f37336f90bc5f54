"""End-to-end jobs. Each query function takes (spark, data_dir) and returns a DataFrame;
job runners add the writes, logs and gates a scheduled run needs."""

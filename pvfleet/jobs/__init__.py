"""Ready-to-run jobs over a folder of landing tables.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` (``inverter_log``, ``weather_obs``, ``irradiance_obs``,
``source_files``, ``meter_lines``, ``mapping_replies``) and returns the
resulting DataFrame.  Jobs that keep intermediate tables write them below
the session's checkpoint folder.
"""

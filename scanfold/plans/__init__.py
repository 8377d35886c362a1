"""Jobs and reports. Each public ``name(spark, folder)`` reads the run tables in
``folder`` and returns the job's result as a lazy DataFrame."""

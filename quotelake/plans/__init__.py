"""Jobs and reports. Each public function of the ``*_reports`` and ``*_jobs`` modules
takes ``(spark, folder)``, reads the folder's tables and returns a DataFrame."""

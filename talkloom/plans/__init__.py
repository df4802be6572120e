"""Runnable jobs.  Each public function takes ``(spark, root)`` where ``root`` is
the folder holding the input tables, and returns the job's result DataFrame.
Jobs that store collections write them below ``spark.checkpoint.dir`` and
return what they stored, read back."""

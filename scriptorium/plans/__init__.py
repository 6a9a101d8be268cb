"""Jobs bound to the stored tables.  Each job takes the session and the folder
holding the tables, and returns a DataFrame.  Where a job's answer can be
stated in SQL, the module keeps that statement beside it as a constant ending
in ``_SQL``; it reads tables registered as views under their own names."""

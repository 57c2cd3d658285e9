"""Sources: landed files (workbooks, archives) decoded by Spark jobs."""

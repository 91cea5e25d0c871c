"""Ready-made jobs over the input tables, each ``job(spark, data_dir) -> DataFrame``.

``document_jobs`` (landed PDF files), ``chunk_jobs`` (landed text chunks),
``json_jobs`` (landed JSON event lines), ``event_jobs`` (the learner event feed)
and ``table_jobs`` (table management). Jobs that publish a table write it to a
fresh warehouse folder under the session's shared folder and return it read
back by name.
"""

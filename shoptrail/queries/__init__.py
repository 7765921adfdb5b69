"""Named queries over a folder of the shop's stored logs. Each query is a function taking ``(spark, folder)``.

A query named after a job runs that job end to end in a temporary location and returns its output. Where
the result can be specified exactly, a ``.sql`` file of the same name next to the query holds the reference SQL.
"""

"""Job-market analytics on Spark.

Raw landing files of a job board (postings, companies, skills, benefits,
industries) are loaded into a bronze layer, cleaned and typed into silver,
and published as a gold star schema that the analyses read.  Every step is a
DataFrame function, so Catalyst plans and Spark runs the whole job.
"""

__all__ = ["session"]

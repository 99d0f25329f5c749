"""Gold facts kept current as batches arrive, instead of rebuilt.

Rows may come in any order: links before their postings, postings before
their companies.  A batch renews only the facts that it touches: those of its
own postings and links, of stored postings whose company it brings, and of
stored links whose posting changed.  All facts of one job id are renewed
together, so repeated postings and companies multiply as in a full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import to_integer
from jobmarket.plans import gold
from jobmarket.sources.changelog import KeyedChangeLog

RECEIVED = ["job_postings", "companies", "job_industries"]


class GoldUpkeep:
    """The two gold facts under ``path``, and all silver rows received for them."""

    def __init__(self, spark: SparkSession, path: str):
        log = lambda name: KeyedChangeLog(spark, f"{path.rstrip('/')}/{name}", ["job"])
        self.received = {name: log(f"received/{name}") for name in RECEIVED}
        self.postings, self.industries, self.finished = log("fact_job_postings"), log("fact_job_industries"), log("finished")

    def update(self, batch_id: int, job_postings: DataFrame, companies: DataFrame, job_industries: DataFrame) -> None:
        """Bring both facts up to date with a batch of silver rows.

        Batches may come in any order, one at a time.  The last write finishes
        a batch.  One that was stopped before is sent again and replaces what
        it had written; a finished one changes nothing.
        """
        if self.finished.has(batch_id):
            return
        # Facts are renewed in the order in which batches arrive, whatever their ids.
        turn = self.industries.latest() + 1
        job = to_integer("job_id").alias("job")
        self.received["job_postings"].write(job_postings.select("*", job, to_integer("company_name").alias("employer")), batch_id)
        self.received["companies"].write(companies, batch_id)
        self.received["job_industries"].write(job_industries.select("*", F.col("job_id").alias("job")), batch_id)
        postings, firms, links = (self.received[name].all_rows() for name in RECEIVED)

        new_firms = companies.where("company_id is not null").select(F.col("company_id").alias("employer")).distinct()
        late = postings.join(new_firms, "employer", "left_semi").select("job")
        touched = late.union(job_postings.select(job)).distinct()
        facts = gold.fact_job_postings(postings.join(touched, "job", "left_semi").drop("job", "employer"), gold.dim_companies(firms))
        self.postings.write(facts.select("*", job), turn)

        # Links without a job id match no posting, and are renewed whenever a batch has any.
        touched = touched.union(job_industries.select("job_id")).distinct().withColumnRenamed("job", "touched")
        renewed = links.join(touched, F.col("job").eqNullSafe(F.col("touched")), "left_semi").drop("job")
        changed = self.postings.groups().drop("job")
        self.industries.write(gold.fact_job_industries(renewed, changed).select("*", F.col("job_id").alias("job")), turn)
        self.finished.write(job_postings.sparkSession.range(0), batch_id)

    def fact_job_postings(self) -> DataFrame:
        return self.postings.groups().drop("job")

    def fact_job_industries(self) -> DataFrame:
        return self.industries.groups().drop("job")

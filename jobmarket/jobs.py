"""Catalogue of the runnable jobs: name -> function of (spark, root).

``root`` is a folder holding one Parquet table per source
(``job_postings.parquet``, ``companies.parquet``, ...).  Used by the command
line in ``jobmarket.__main__``.
"""

from __future__ import annotations

from jobmarket.plans import (
    analyses,
    companies,
    current,
    layer_jobs,
    pay_model,
    postings,
    quality,
    relations,
    skills,
    stock,
    text_mining,
)


def _collect(*modules) -> dict:
    jobs = {}
    for module in modules:
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[4:]] = getattr(module, name)
    return jobs


JOBS = _collect(analyses, companies, current, layer_jobs, pay_model, postings, quality, relations, skills,
                stock, text_mining)

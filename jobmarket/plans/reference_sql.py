"""Reference SQL for the layer relations and analyses.

Each constant states, in plain SQL over the raw source tables (registered as
views under their own names, JSON sources as text in ``data``), what the
query of the same name returns.  The tests run them in DuckDB and compare
with the Spark jobs.  Derived relations are inlined as CTEs.
"""

from __future__ import annotations


def _int(x: str) -> str:
    """Numeric text to a 64-bit integer, rounding halves away from zero."""
    return f"CAST(round(CAST({x} AS DOUBLE)) AS BIGINT)"


def _json_int(key: str) -> str:
    return _int(f"json_extract_string(data, '$.{key}')")


def _json_text(key: str) -> str:
    return f"json_extract_string(data, '$.{key}')"


def _bool(x: str) -> str:
    t = f"lower(trim({x}))"
    return (
        f"CASE WHEN {t} IN ('1','true','t','yes','y') THEN true "
        f"WHEN {t} IN ('0','false','f','no','n') THEN false END"
    )


def _with(*ctes: tuple[str, str], body: str) -> str:
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


SILVER_JOB_POSTINGS = f"""
SELECT job_id, company_name, title, description,
       CAST(max_salary AS DOUBLE) AS max_salary,
       CAST(med_salary AS DOUBLE) AS med_salary,
       CAST(min_salary AS DOUBLE) AS min_salary,
       pay_period, formatted_work_type, location,
       {_int('applies')} AS applies,
       epoch_ms({_int('original_listed_time')}) AS original_listed_time,
       CASE WHEN remote_allowed = '1' THEN true WHEN remote_allowed = '0' THEN false END AS remote_allowed,
       {_int('views')} AS views,
       formatted_experience_level,
       {_bool('sponsored')} AS sponsored,
       work_type, currency, compensation_type
FROM job_postings
WHERE job_id IS NOT NULL AND title IS NOT NULL AND company_name IS NOT NULL
  AND trim(title, ' ') <> ''
  AND (min_salary IS NULL OR CAST(min_salary AS DOUBLE) > 0)
  AND (max_salary IS NULL OR CAST(max_salary AS DOUBLE) > 0)
"""

SILVER_BENEFITS = f"""
SELECT job_id, {_bool('inferred')} AS inferred, type AS benefit_type
FROM benefits WHERE type IS NOT NULL
"""

SILVER_EMPLOYEE_COUNTS = f"""
SELECT company_id, {_int('employee_count')} AS employee_count, {_int('follower_count')} AS follower_count,
       epoch_ms({_int('time_recorded')}) AS time_recorded
FROM employee_counts
WHERE CAST(employee_count AS DOUBLE) >= 0 AND CAST(follower_count AS DOUBLE) >= 0
"""

SILVER_JOB_SKILLS = "SELECT job_id, skill_abr FROM job_skills"

SILVER_COMPANIES = f"""
SELECT {_json_int('company_id')} AS company_id, {_json_text('name')} AS company_name,
       {_json_text('description')} AS description, {_json_int('company_size')} AS company_size,
       {_json_text('state')} AS state, {_json_text('country')} AS country, {_json_text('city')} AS city,
       {_json_text('zip_code')} AS zip_code, {_json_text('address')} AS address, {_json_text('url')} AS url
FROM companies
"""

SILVER_COMPANY_INDUSTRIES = f"""
SELECT {_json_int('company_id')} AS company_id, {_json_text('industry')} AS industry FROM company_industries
"""

SILVER_COMPANY_SPECIALITIES = f"""
SELECT {_json_int('company_id')} AS company_id, {_json_text('speciality')} AS speciality FROM company_specialities
"""

SILVER_JOB_INDUSTRIES = f"""
SELECT {_json_int('job_id')} AS job_id, {_json_int('industry_id')} AS industry_id FROM job_industries
"""

_SIZE_LABEL = """CASE company_size
         WHEN 0 THEN 'Très petite (< 10)' WHEN 1 THEN 'Petite (10-50)'
         WHEN 2 THEN 'Petite-Moyenne (50-200)' WHEN 3 THEN 'Moyenne (200-500)'
         WHEN 4 THEN 'Grande (500-1000)' WHEN 5 THEN 'Très grande (1000-5000)'
         WHEN 6 THEN 'Énorme (5000-10000)' WHEN 7 THEN 'Géant (> 10000)'
         ELSE 'Non renseigné' END"""

DIM_COMPANIES_BODY = f"""
SELECT company_id, coalesce(company_name, 'Unknown') AS company_name, description,
       {_SIZE_LABEL} AS company_size_label, country, city, url
FROM silver_companies
"""

DIM_JOBS_BODY = """
SELECT job_id, coalesce(title, 'Unknown') AS job_title, formatted_work_type, formatted_experience_level,
       location, remote_allowed, work_type, coalesce(pay_period, 'Not specified') AS pay_period, currency,
       min_salary, med_salary, max_salary
FROM silver_job_postings
"""

FACT_JOB_POSTINGS_BODY = f"""
SELECT p.job_id, p.company_name, p.title AS job_title, p.formatted_work_type, p.formatted_experience_level,
       p.location, p.remote_allowed, p.min_salary, p.med_salary, p.max_salary, p.pay_period, p.applies,
       p.views, p.original_listed_time, p.sponsored, c.company_id, c.company_size_label, c.country, c.city
FROM silver_job_postings p
LEFT JOIN dim_companies c ON {_int('p.company_name')} = c.company_id
WHERE p.title IS NOT NULL
"""

FACT_JOB_INDUSTRIES_BODY = f"""
SELECT l.job_id, l.industry_id, f.job_title, f.min_salary, f.med_salary, f.max_salary, f.company_size_label
FROM silver_job_industries l
LEFT JOIN fact_job_postings f ON l.job_id = {_int('f.job_id')}
"""

_SP = ("silver_job_postings", SILVER_JOB_POSTINGS)
_SC = ("silver_companies", SILVER_COMPANIES)
_SJI = ("silver_job_industries", SILVER_JOB_INDUSTRIES)
_SCI = ("silver_company_industries", SILVER_COMPANY_INDUSTRIES)
_DC = ("dim_companies", DIM_COMPANIES_BODY)
_DJ = ("dim_jobs", DIM_JOBS_BODY)
_FP = ("fact_job_postings", FACT_JOB_POSTINGS_BODY)
_FI = ("fact_job_industries", FACT_JOB_INDUSTRIES_BODY)
_POSTING_FACT = (_SP, _SC, _DC, _FP)
_BRIDGE_FACT = (*_POSTING_FACT, _SJI, _FI)

DIM_COMPANIES = _with(_SC, body=DIM_COMPANIES_BODY)
DIM_JOBS = _with(_SP, body=DIM_JOBS_BODY)
FACT_JOB_POSTINGS = _with(_SP, _SC, _DC, body=FACT_JOB_POSTINGS_BODY)
FACT_JOB_INDUSTRIES = _with(*_POSTING_FACT, _SJI, body=FACT_JOB_INDUSTRIES_BODY)

TOP_TITLES = _with(*_BRIDGE_FACT, body="""
SELECT industry_id, job_title, count(*) AS nb_offres
FROM fact_job_industries WHERE job_title IS NOT NULL
GROUP BY industry_id, job_title
ORDER BY nb_offres DESC, industry_id ASC NULLS LAST, job_title ASC NULLS LAST
LIMIT 10
""")

TOP_SALARIES = _with(*_BRIDGE_FACT, body="""
SELECT industry_id, job_title, avg(med_salary) AS avg_salary
FROM fact_job_industries WHERE med_salary IS NOT NULL
GROUP BY industry_id, job_title
ORDER BY avg_salary DESC, industry_id ASC NULLS LAST, job_title ASC NULLS LAST
LIMIT 10
""")

POSTINGS_BY_COMPANY_SIZE = _with(*_POSTING_FACT, body="""
SELECT company_size_label, count(*) AS nb_offres FROM fact_job_postings
GROUP BY company_size_label ORDER BY nb_offres DESC, company_size_label ASC NULLS LAST
""")

POSTINGS_BY_INDUSTRY_ID = _with(*_BRIDGE_FACT, body="""
SELECT industry_id, count(*) AS nb_offres FROM fact_job_industries
GROUP BY industry_id ORDER BY nb_offres DESC, industry_id ASC NULLS LAST
""")

POSTINGS_BY_SECTOR = _with(*_POSTING_FACT, _SCI, body="""
SELECT ci.industry AS secteur_activite, count(*) AS nb_offres
FROM fact_job_postings f JOIN silver_company_industries ci ON f.company_id = ci.company_id
WHERE ci.industry IS NOT NULL
GROUP BY ci.industry ORDER BY nb_offres DESC, secteur_activite ASC
""")

POSTINGS_BY_WORK_TYPE = _with(_SP, _DJ, body="""
SELECT formatted_work_type, count(*) AS nb_offres FROM dim_jobs
GROUP BY formatted_work_type ORDER BY nb_offres DESC, formatted_work_type ASC NULLS LAST
""")

MISSING_COMPANY_SIZES = _with(_SC, body="SELECT count(*) AS null_count FROM silver_companies WHERE company_size IS NULL")

FACT_POSTING_COUNT = _with(*_POSTING_FACT, body="SELECT count(*) AS total FROM fact_job_postings")


def _distinct(ctes, relation: str, col: str, n: int) -> str:
    return _with(*ctes, body=f"""
SELECT {col} FROM (SELECT DISTINCT {col} FROM {relation}) ORDER BY {col} ASC NULLS LAST LIMIT {n}
""")


DISTINCT_WORK_TYPES = _distinct(_POSTING_FACT, "fact_job_postings", "formatted_work_type", 20)
DISTINCT_SIZE_LABELS = _distinct(_POSTING_FACT, "fact_job_postings", "company_size_label", 20)
DISTINCT_INDUSTRY_IDS = _distinct(_BRIDGE_FACT, "fact_job_industries", "industry_id", 20)
DISTINCT_POSTING_COMPANY_NAMES = _distinct((_SP,), "silver_job_postings", "company_name", 10)
DISTINCT_COMPANY_NAMES = _distinct((_SC,), "silver_companies", "company_name", 10)

DASHBOARD_REPORT = _with(*_BRIDGE_FACT, _SCI, _DJ, body="""
SELECT * FROM (
  SELECT 'top_titles' AS analysis,
         CAST(row_number() OVER (ORDER BY nb_offres DESC, industry_id ASC NULLS LAST, job_title ASC NULLS LAST) AS BIGINT) AS rank,
         job_title AS label, industry_id, CAST(nb_offres AS DOUBLE) AS value
  FROM (SELECT industry_id, job_title, count(*) AS nb_offres FROM fact_job_industries
        WHERE job_title IS NOT NULL GROUP BY ALL) t
  QUALIFY rank <= 10
)
UNION ALL
SELECT * FROM (
  SELECT 'top_salaries',
         CAST(row_number() OVER (ORDER BY avg_salary DESC, industry_id ASC NULLS LAST, job_title ASC NULLS LAST) AS BIGINT) AS rank,
         job_title, industry_id, avg_salary
  FROM (SELECT industry_id, job_title, avg(med_salary) AS avg_salary FROM fact_job_industries
        WHERE med_salary IS NOT NULL GROUP BY ALL) t
  QUALIFY rank <= 10
)
UNION ALL
SELECT 'postings_by_company_size',
       CAST(row_number() OVER (ORDER BY count(*) DESC, company_size_label ASC NULLS LAST) AS BIGINT),
       company_size_label, CAST(NULL AS BIGINT), CAST(count(*) AS DOUBLE)
FROM fact_job_postings GROUP BY company_size_label
UNION ALL
SELECT 'postings_by_sector',
       CAST(row_number() OVER (ORDER BY count(*) DESC, ci.industry ASC) AS BIGINT),
       ci.industry, CAST(NULL AS BIGINT), CAST(count(*) AS DOUBLE)
FROM fact_job_postings f JOIN silver_company_industries ci ON f.company_id = ci.company_id
WHERE ci.industry IS NOT NULL GROUP BY ci.industry
UNION ALL
SELECT 'postings_by_work_type',
       CAST(row_number() OVER (ORDER BY count(*) DESC, formatted_work_type ASC NULLS LAST) AS BIGINT),
       formatted_work_type, CAST(NULL AS BIGINT), CAST(count(*) AS DOUBLE)
FROM dim_jobs GROUP BY formatted_work_type
""")

# Query name -> reference SQL, for the relations and analyses defined above.
REFERENCE_SQL = {
    "silver_job_postings": SILVER_JOB_POSTINGS,
    "silver_benefits": SILVER_BENEFITS,
    "silver_employee_counts": SILVER_EMPLOYEE_COUNTS,
    "silver_job_skills": SILVER_JOB_SKILLS,
    "silver_companies": SILVER_COMPANIES,
    "silver_company_industries": SILVER_COMPANY_INDUSTRIES,
    "silver_company_specialities": SILVER_COMPANY_SPECIALITIES,
    "silver_job_industries": SILVER_JOB_INDUSTRIES,
    "dim_companies": DIM_COMPANIES,
    "dim_jobs": DIM_JOBS,
    "fact_job_postings": FACT_JOB_POSTINGS,
    "fact_job_industries": FACT_JOB_INDUSTRIES,
    "top_titles": TOP_TITLES,
    "top_salaries": TOP_SALARIES,
    "postings_by_company_size": POSTINGS_BY_COMPANY_SIZE,
    "postings_by_industry_id": POSTINGS_BY_INDUSTRY_ID,
    "postings_by_sector": POSTINGS_BY_SECTOR,
    "postings_by_work_type": POSTINGS_BY_WORK_TYPE,
    "missing_company_sizes": MISSING_COMPANY_SIZES,
    "fact_posting_count": FACT_POSTING_COUNT,
    "distinct_work_types": DISTINCT_WORK_TYPES,
    "distinct_size_labels": DISTINCT_SIZE_LABELS,
    "distinct_industry_ids": DISTINCT_INDUSTRY_IDS,
    "distinct_posting_company_names": DISTINCT_POSTING_COMPANY_NAMES,
    "distinct_company_names": DISTINCT_COMPANY_NAMES,
    "dashboard_report": DASHBOARD_REPORT,
}


# Analyses of cleaned postings, skills, companies and data quality.

# White space as Java's Unicode-aware \s sees it (space, tab, newlines, no-break spaces, ...).
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _fold(x: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({x})), '{_WS}', ' ', 'g'), ' ')"


def _words(x: str) -> str:
    return f"list_transform(list_filter(regexp_split_to_array({x}, '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> ''), lambda w: lower(w))"


_POINT = "coalesce(med_salary, CASE WHEN min_salary IS NOT NULL AND max_salary IS NOT NULL THEN (min_salary + max_salary) / 2 END)"
_ANNUAL = (
    f"CASE WHEN {_POINT} > 0 THEN {_POINT} * CASE pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 "
    "WHEN 'BIWEEKLY' THEN 26 WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END END"
)
_ANNUAL_ROWS = ("annual_rows", f"""
SELECT {_fold('title')} AS title_key, {_ANNUAL} AS annual
FROM silver_job_postings WHERE currency = 'USD' AND {_ANNUAL} IS NOT NULL
""")
_SJS = ("silver_job_skills", SILVER_JOB_SKILLS)
_SB = ("silver_benefits", SILVER_BENEFITS)
_SEC = ("silver_employee_counts", SILVER_EMPLOYEE_COUNTS)
_SCS = ("silver_company_specialities", SILVER_COMPANY_SPECIALITIES)
_KEEP = """job_id IS NOT NULL AND title IS NOT NULL AND company_name IS NOT NULL AND trim(title, ' ') <> ''
  AND (min_salary IS NULL OR CAST(min_salary AS DOUBLE) > 0) AND (max_salary IS NULL OR CAST(max_salary AS DOUBLE) > 0)"""

ANNUALIZED_SALARY_BY_TITLE = _with(_SP, _ANNUAL_ROWS, body="""
SELECT title_key, count(*) AS postings, avg(annual) AS mean_annual, min(annual) AS min_annual, max(annual) AS max_annual
FROM annual_rows GROUP BY title_key
""")

EXPERIENCE_LEVEL_SUMMARY = _with(_SP, body=f"""
SELECT formatted_experience_level, count(*) AS postings,
       count(CASE WHEN pay_period = 'YEARLY' THEN {_POINT} END) AS yearly_salaried,
       avg(CASE WHEN pay_period = 'YEARLY' THEN {_POINT} END) AS mean_yearly_pay
FROM silver_job_postings GROUP BY formatted_experience_level
ORDER BY postings DESC, formatted_experience_level ASC NULLS LAST
""")

PAY_RANGE_WIDTH_BY_EXPERIENCE = _with(_SP, body="""
SELECT formatted_experience_level, count(w) AS ranged_postings, avg(w) AS mean_width,
       count(CASE WHEN w >= 1.5 THEN 1 END) AS wide_ranges,
       count(CASE WHEN w < 1 THEN 1 END) AS inverted_ranges
FROM (SELECT formatted_experience_level,
             CASE WHEN min_salary <> 0 THEN max_salary / min_salary END AS w
      FROM silver_job_postings)
GROUP BY formatted_experience_level
ORDER BY ranged_postings DESC, formatted_experience_level ASC NULLS LAST
""")

REMOTE_SHARE_BY_WORK_TYPE = _with(_SP, body="""
SELECT formatted_work_type, count(*) AS postings,
       count(CASE WHEN remote_allowed THEN 1 END) AS remote_yes,
       count(CASE WHEN NOT remote_allowed THEN 1 END) AS remote_no,
       count(CASE WHEN remote_allowed IS NULL THEN 1 END) AS remote_unknown,
       count(CASE WHEN remote_allowed THEN 1 END) / count(*) AS remote_share
FROM silver_job_postings GROUP BY formatted_work_type
""")

POSTINGS_BY_STATE = _with(_SP, body="""
SELECT nullif(regexp_extract(location, '^(?s:.*, )?([A-Z]{2})$', 1), '') AS state, count(*) AS postings
FROM silver_job_postings GROUP BY 1 ORDER BY postings DESC, state ASC NULLS LAST
""")

MONTHLY_POSTINGS_BY_WORK_TYPE = _with(_SP, body="""
SELECT CAST(date_trunc('month', original_listed_time) AS DATE) AS month, formatted_work_type, count(*) AS postings
FROM silver_job_postings GROUP BY 1, 2
""")

ENGAGEMENT_BY_WORK_TYPE = _with(_SP, body="""
SELECT formatted_work_type, sponsored, count(*) AS postings,
       coalesce(sum(views), 0) AS total_views, coalesce(sum(applies), 0) AS total_applies,
       CASE WHEN sum(CASE WHEN applies IS NOT NULL THEN views END) <> 0
            THEN sum(CASE WHEN views IS NOT NULL THEN applies END) / sum(CASE WHEN applies IS NOT NULL THEN views END)
       END AS apply_rate
FROM silver_job_postings GROUP BY formatted_work_type, sponsored
""")

NORMALIZED_TITLE_COUNTS = _with(_SP, body=f"""
SELECT {_fold('title')} AS title_key, count(*) AS postings, count(DISTINCT title) AS spellings
FROM silver_job_postings GROUP BY 1
""")

DESCRIPTION_LENGTH_BY_WORK_TYPE = _with(_SP, body="""
SELECT formatted_work_type, count(*) AS postings, count(*) - count(description) AS null_descriptions,
       avg(length(description)) AS mean_chars, max(length(description)) AS max_chars
FROM silver_job_postings GROUP BY formatted_work_type
""")

TIME_TO_CLOSE_BY_WORK_TYPE = f"""
SELECT formatted_work_type, count(*) AS closed_postings,
       avg((CAST(closed_time AS DOUBLE) - CAST(listed_time AS DOUBLE)) / 86400000) AS mean_days_open,
       max((CAST(closed_time AS DOUBLE) - CAST(listed_time AS DOUBLE)) / 86400000) AS max_days_open
FROM job_postings
WHERE {_KEEP} AND closed_time IS NOT NULL AND listed_time IS NOT NULL
GROUP BY formatted_work_type
"""

DESCRIPTION_KEYWORD_SEARCH = _with(_SP, body=f"""
SELECT job_id, title, hits FROM (
  SELECT job_id, title, len(list_filter({_words('description')}, lambda w: w = 'hybrid')) AS hits
  FROM silver_job_postings WHERE description IS NOT NULL
) WHERE hits > 0
""")

TOP_HIRING_COMPANIES = _with(_SP, _SC, body=f"""
SELECT f.company_id, coalesce(f.name, 'Unknown') AS company_name,
       {_SIZE_LABEL.replace('company_size', 'f.size')} AS company_size_label, p.postings
FROM (SELECT {_int('company_name')} AS company_id, count(*) AS postings FROM silver_job_postings GROUP BY 1) p
JOIN (SELECT company_id, min(company_name) AS name, max(company_size) AS size FROM silver_companies
      WHERE company_id IS NOT NULL GROUP BY company_id) f ON p.company_id = f.company_id
ORDER BY p.postings DESC, f.company_id ASC LIMIT 20
""")

TOP_TITLES_PER_INDUSTRY = _with(*_BRIDGE_FACT, body="""
SELECT industry_id, rank, job_title, nb_offres FROM (
  SELECT industry_id, job_title, nb_offres,
         row_number() OVER (PARTITION BY industry_id ORDER BY nb_offres DESC, job_title ASC) AS rank
  FROM (SELECT industry_id, job_title, count(*) AS nb_offres FROM fact_job_industries
        WHERE job_title IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
""")

TOP_SALARIES_PER_INDUSTRY = _with(*_BRIDGE_FACT, body="""
SELECT industry_id, rank, job_title, avg_salary, postings FROM (
  SELECT industry_id, job_title, avg_salary, postings,
         row_number() OVER (PARTITION BY industry_id ORDER BY avg_salary DESC, job_title ASC NULLS LAST) AS rank
  FROM (SELECT industry_id, job_title, avg(med_salary) AS avg_salary, count(*) AS postings
        FROM fact_job_industries WHERE med_salary IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
""")

TOP_SKILLS = _with(_SJS, body="""
SELECT skill_abr, count(*) AS skill_rows, count(DISTINCT job_id) AS jobs FROM silver_job_skills
GROUP BY skill_abr ORDER BY skill_rows DESC, skill_abr ASC NULLS LAST
""")

SKILLS_BY_INDUSTRY = _with(_SJS, _SJI, body=f"""
SELECT i.industry_id, s.skill_abr, count(DISTINCT i.job_id) AS jobs
FROM silver_job_skills s JOIN silver_job_industries i ON {_int('s.job_id')} = i.job_id
GROUP BY i.industry_id, s.skill_abr
""")

_JOB_SKILL_SETS = ("job_skill_sets", """
SELECT DISTINCT job_id, skill_abr FROM silver_job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL
""")

SKILL_PAIRS = _with(_SJS, _JOB_SKILL_SETS, body="""
SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(*) AS jobs,
       any_value(na.n) AS jobs_a, any_value(nb.n) AS jobs_b
FROM job_skill_sets a JOIN job_skill_sets b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
JOIN (SELECT skill_abr, count(*) AS n FROM job_skill_sets GROUP BY 1) na ON na.skill_abr = a.skill_abr
JOIN (SELECT skill_abr, count(*) AS n FROM job_skill_sets GROUP BY 1) nb ON nb.skill_abr = b.skill_abr
GROUP BY a.skill_abr, b.skill_abr
""")

SALARY_BY_SKILL = _with(_SP, _SJS, body=f"""
SELECT s.skill_abr, count(*) AS postings, avg(p.point) AS mean_yearly_pay
FROM (SELECT {_int('job_id')} AS job_key, {_POINT} AS point FROM silver_job_postings
      WHERE pay_period = 'YEARLY' AND {_POINT} IS NOT NULL) p
JOIN (SELECT DISTINCT {_int('job_id')} AS job_key, skill_abr FROM silver_job_skills
      WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL) s ON p.job_key = s.job_key
GROUP BY s.skill_abr
""")

BENEFITS_BY_TYPE = _with(_SB, body="""
SELECT benefit_type, count(*) AS benefit_rows, count(DISTINCT job_id) AS jobs,
       CASE WHEN count(inferred) > 0 THEN count(CASE WHEN inferred THEN 1 END) / count(inferred) END AS inferred_share
FROM silver_benefits GROUP BY benefit_type
""")

BENEFIT_COVERAGE_BY_COMPANY_SIZE = _with(*_POSTING_FACT, _SB, body="""
SELECT company_size_label, count(*) AS jobs, count(b.job_id) AS with_benefits, count(b.job_id) / count(*) AS share
FROM (SELECT DISTINCT company_size_label, job_id FROM fact_job_postings WHERE job_id IS NOT NULL) j
LEFT JOIN (SELECT DISTINCT job_id FROM silver_benefits) b USING (job_id)
GROUP BY company_size_label
""")

COMPANY_SIZE_AT_LISTING = _with(_SP, _SEC, body=f"""
SELECT e.job_id, e.company_id, e.original_listed_time, s.employee_count, s.time_recorded AS snapshot_time
FROM (SELECT DISTINCT job_id, {_int('company_name')} AS company_id, original_listed_time FROM silver_job_postings
      WHERE job_id IS NOT NULL AND original_listed_time IS NOT NULL) e
LEFT JOIN (SELECT {_int('company_id')} AS company_id, employee_count, time_recorded FROM silver_employee_counts) s
  ON s.company_id = e.company_id AND s.time_recorded <= e.original_listed_time
QUALIFY row_number() OVER (PARTITION BY e.job_id, e.company_id, e.original_listed_time
                           ORDER BY s.time_recorded DESC NULLS LAST, s.employee_count DESC NULLS LAST) = 1
""")

_SNAPS = ("snaps", f"""
SELECT {_int('company_id')} AS company_id, employee_count, follower_count, time_recorded
FROM silver_employee_counts WHERE {_int('company_id')} IS NOT NULL
""")

COMPANY_GROWTH = _with(_SEC, _SNAPS, body="""
SELECT company_id, f.time_recorded AS first_time, l.time_recorded AS last_time,
       f.employee_count AS employees_first, l.employee_count AS employees_last,
       f.follower_count AS followers_first, l.follower_count AS followers_last,
       CASE WHEN f.employee_count <> 0 THEN l.employee_count / f.employee_count - 1 END AS employee_growth
FROM (SELECT * FROM snaps WHERE time_recorded IS NOT NULL QUALIFY row_number() OVER (PARTITION BY company_id
        ORDER BY time_recorded ASC, employee_count DESC, follower_count DESC) = 1) f
JOIN (SELECT * FROM snaps WHERE time_recorded IS NOT NULL QUALIFY row_number() OVER (PARTITION BY company_id
        ORDER BY time_recorded DESC, employee_count DESC, follower_count DESC) = 1) l USING (company_id)
WHERE company_id IN (SELECT company_id FROM snaps GROUP BY 1 HAVING count(DISTINCT time_recorded) >= 2)
""")

EMPLOYEE_COUNTS_LATEST = _with(_SEC, _SNAPS, body="""
SELECT company_id, employee_count, follower_count, time_recorded, snapshots FROM (
  SELECT *, count(*) OVER (PARTITION BY company_id) AS snapshots,
         row_number() OVER (PARTITION BY company_id
                            ORDER BY time_recorded DESC, employee_count DESC, follower_count DESC) AS r
  FROM snaps) WHERE r = 1
""")

SPECIALITY_COUNTS = _with(_SCS, body=f"""
SELECT {_fold('speciality')} AS speciality_key, count(DISTINCT company_id) AS companies,
       count(DISTINCT speciality) AS spellings
FROM silver_company_specialities WHERE speciality IS NOT NULL GROUP BY 1
ORDER BY companies DESC, speciality_key ASC
""")

SECTOR_SALARY = _with(*_POSTING_FACT, _SCI, body=f"""
SELECT ci.industry, count(*) AS postings, avg({_POINT.replace('med_salary', 'f.med_salary').replace('min_salary', 'f.min_salary').replace('max_salary', 'f.max_salary')}) AS mean_yearly_pay
FROM fact_job_postings f JOIN silver_company_industries ci ON f.company_id = ci.company_id
WHERE ci.industry IS NOT NULL AND f.pay_period = 'YEARLY'
  AND {_POINT.replace('med_salary', 'f.med_salary').replace('min_salary', 'f.min_salary').replace('max_salary', 'f.max_salary')} IS NOT NULL
GROUP BY ci.industry
""")

DUPLICATE_COMPANIES = _with(_SC, body="""
SELECT company_id, count(*) AS copies, count(DISTINCT company_size) AS distinct_sizes,
       count(DISTINCT (company_id, company_name, description, company_size, state, country, city, zip_code,
                       address, url)) > 1 AS conflicting
FROM silver_companies WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 2
""")

UNMATCHED_POSTINGS = _with(_SP, _SC, body=f"""
SELECT {_int('company_name')} AS company_id, count(*) AS postings FROM silver_job_postings
WHERE {_int('company_name')} NOT IN (SELECT company_id FROM silver_companies WHERE company_id IS NOT NULL)
GROUP BY 1
""")

APPROX_DISTINCT_COMPANIES_BY_SECTOR_EXACT = _with(_SCI, body="""
SELECT industry, count(DISTINCT company_id) AS companies FROM silver_company_industries
WHERE industry IS NOT NULL AND company_id IS NOT NULL GROUP BY industry
""")

LAYER_RECONCILIATION = _with(
    _SP, _SB, _SEC, _SJS, _SC, _SCI, _SCS, _SJI,
    body="\nUNION ALL\n".join(
        f"SELECT '{n}' AS relation, (SELECT count(*) FROM {n}) AS raw_rows, (SELECT count(*) FROM silver_{n}) AS silver_rows,"
        f" (SELECT count(*) FROM {n}) - (SELECT count(*) FROM silver_{n}) AS dropped_rows"
        for n in ["job_postings", "benefits", "employee_counts", "job_skills", "companies", "company_industries",
                  "company_specialities", "job_industries"]
    ),
)


def _audit(col: str, converted: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_values, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({converted}) IS NOT NULL) AS converted, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({converted}) IS NULL) AS unconverted FROM job_postings"
    )


def _try_int(x: str) -> str:
    return f"CAST(round(TRY_CAST({x} AS DOUBLE)) AS BIGINT)"


VALUE_CAST_AUDIT = "\nUNION ALL\n".join([
    _audit("max_salary", "TRY_CAST(max_salary AS DOUBLE)"),
    _audit("med_salary", "TRY_CAST(med_salary AS DOUBLE)"),
    _audit("min_salary", "TRY_CAST(min_salary AS DOUBLE)"),
    _audit("applies", _try_int("applies")),
    _audit("views", _try_int("views")),
    _audit("original_listed_time", _try_int("original_listed_time")),
    _audit("remote_allowed", "CASE WHEN remote_allowed = '1' THEN true WHEN remote_allowed = '0' THEN false END"),
    _audit("sponsored", _bool("sponsored")),
])

POSTING_REJECTS = """
SELECT job_id, company_name, title, min_salary, max_salary, reason FROM (
  SELECT *, CASE WHEN job_id IS NULL THEN 'missing_job_id' WHEN title IS NULL THEN 'missing_title'
                 WHEN company_name IS NULL THEN 'missing_company' WHEN trim(title, ' ') = '' THEN 'blank_title'
                 WHEN CAST(min_salary AS DOUBLE) <= 0 THEN 'min_salary_not_positive'
                 WHEN CAST(max_salary AS DOUBLE) <= 0 THEN 'max_salary_not_positive' END AS reason
  FROM job_postings) WHERE reason IS NOT NULL
"""

ORPHAN_JOB_REFERENCES = _with(
    _SJI,
    ("known", f"SELECT DISTINCT {_int('job_id')} AS job_key FROM job_postings WHERE job_id IS NOT NULL"),
    body="\nUNION ALL\n".join(
        f"SELECT '{name}' AS source, count(*) AS orphan_rows, count(DISTINCT job_key) AS orphan_jobs "
        f"FROM (SELECT {key} AS job_key FROM {rel}) r WHERE job_key IS NULL OR job_key NOT IN (SELECT job_key FROM known)"
        for name, key, rel in [
            ("benefits", _int("job_id"), "benefits"),
            ("job_skills", _int("job_id"), "job_skills"),
            ("job_industries", "job_id", "silver_job_industries"),
        ]
    ),
)

_RAW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "job_id", "company_name", "title", "description", "max_salary", "med_salary", "min_salary", "pay_period",
    "formatted_work_type", "location", "applies", "original_listed_time", "remote_allowed", "views",
    "job_posting_url", "application_url", "application_type", "expiry", "closed_time", "formatted_experience_level",
    "skills_desc", "listed_time", "posting_domain", "sponsored", "work_type", "currency", "compensation_type",
])

DEDUPE_POSTINGS = f"""
SELECT job_id, company_name, title, description,
       CAST(max_salary AS DOUBLE) AS max_salary, CAST(med_salary AS DOUBLE) AS med_salary,
       CAST(min_salary AS DOUBLE) AS min_salary, pay_period, formatted_work_type, location,
       {_int('applies')} AS applies, epoch_ms({_int('original_listed_time')}) AS original_listed_time,
       CASE WHEN remote_allowed = '1' THEN true WHEN remote_allowed = '0' THEN false END AS remote_allowed,
       {_int('views')} AS views, formatted_experience_level, {_bool('sponsored')} AS sponsored,
       work_type, currency, compensation_type, epoch_ms({_int('listed_time')}) AS listed_time, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY job_id) AS copies,
         row_number() OVER (PARTITION BY job_id ORDER BY CAST(listed_time AS DOUBLE) DESC NULLS LAST,
                            CAST(views AS DOUBLE) DESC NULLS LAST, CAST(applies AS DOUBLE) DESC NULLS LAST,
                            {_RAW_ORDER}) AS r
  FROM job_postings WHERE {_KEEP}
) WHERE r = 1
"""

REPOST_GROUPS = _with(_SP, body=f"""
SELECT min({_int('job_id')}) AS first_job_id, {_int('company_name')} AS company_id, title,
       count(DISTINCT job_id) AS jobs, min(original_listed_time) AS first_listed, max(original_listed_time) AS last_listed
FROM silver_job_postings WHERE description IS NOT NULL
GROUP BY {_int('company_name')}, title, description HAVING count(DISTINCT job_id) >= 2
""")

REFRESH_SILVER = _with(
    _SP, _SB, _SEC, _SJS, _SC, _SCI, _SCS, _SJI,
    body="\nUNION ALL\n".join(
        f"SELECT '{n}' AS relation, count(*) AS row_count FROM silver_{n}"
        for n in ["job_postings", "benefits", "employee_counts", "job_skills", "companies", "company_industries",
                  "company_specialities", "job_industries"]
    ),
)

BUILD_GOLD = _with(*_BRIDGE_FACT, _DJ, body="""
SELECT 'dim_companies' AS relation, 'view' AS kind, count(*) AS row_count FROM dim_companies
UNION ALL SELECT 'dim_jobs', 'view', count(*) FROM dim_jobs
UNION ALL SELECT 'fact_job_postings', 'table', count(*) FROM fact_job_postings
UNION ALL SELECT 'fact_job_industries', 'table', count(*) FROM fact_job_industries
""")

REFERENCE_SQL.update({
    "annualized_salary_by_title": ANNUALIZED_SALARY_BY_TITLE,
    "experience_level_summary": EXPERIENCE_LEVEL_SUMMARY,
    "pay_range_width_by_experience": PAY_RANGE_WIDTH_BY_EXPERIENCE,
    "remote_share_by_work_type": REMOTE_SHARE_BY_WORK_TYPE,
    "postings_by_state": POSTINGS_BY_STATE,
    "monthly_postings_by_work_type": MONTHLY_POSTINGS_BY_WORK_TYPE,
    "engagement_by_work_type": ENGAGEMENT_BY_WORK_TYPE,
    "normalized_title_counts": NORMALIZED_TITLE_COUNTS,
    "description_length_by_work_type": DESCRIPTION_LENGTH_BY_WORK_TYPE,
    "time_to_close_by_work_type": TIME_TO_CLOSE_BY_WORK_TYPE,
    "description_keyword_search": DESCRIPTION_KEYWORD_SEARCH,
    "top_hiring_companies": TOP_HIRING_COMPANIES,
    "top_titles_per_industry": TOP_TITLES_PER_INDUSTRY,
    "top_salaries_per_industry": TOP_SALARIES_PER_INDUSTRY,
    "benefits_by_type": BENEFITS_BY_TYPE,
    "benefit_coverage_by_company_size": BENEFIT_COVERAGE_BY_COMPANY_SIZE,
    "company_size_at_listing": COMPANY_SIZE_AT_LISTING,
    "company_growth": COMPANY_GROWTH,
    "employee_counts_latest": EMPLOYEE_COUNTS_LATEST,
    "speciality_counts": SPECIALITY_COUNTS,
    "sector_salary": SECTOR_SALARY,
    "duplicate_companies": DUPLICATE_COMPANIES,
    "unmatched_postings": UNMATCHED_POSTINGS,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "value_cast_audit": VALUE_CAST_AUDIT,
    "posting_rejects": POSTING_REJECTS,
    "orphan_job_references": ORPHAN_JOB_REFERENCES,
    "dedupe_postings": DEDUPE_POSTINGS,
    "repost_groups": REPOST_GROUPS,
    "refresh_silver": REFRESH_SILVER,
    "build_gold": BUILD_GOLD,
})

_CURRENT = ("current_postings", DEDUPE_POSTINGS)
_CURRENT_PAY = ("current_pay", f"""
SELECT job_id, {_int('company_name')} AS company_id, formatted_work_type, formatted_experience_level,
       CASE WHEN currency = 'USD' THEN {_ANNUAL} END AS annual
FROM (SELECT *, {_POINT} AS point FROM current_postings)
""")
_FIRMS = ("firms", f"""
SELECT company_id, coalesce(name, 'Unknown') AS company_name, {_SIZE_LABEL} AS company_size_label
FROM (SELECT company_id, min(company_name) AS name, max(company_size) AS company_size FROM silver_companies
      WHERE company_id IS NOT NULL GROUP BY company_id)
""")

POSTING_CUBE = _with(_CURRENT, _CURRENT_PAY, _SC, _SCI, _FIRMS, body="""
, placed AS (
  SELECT p.*, f.company_size_label, i.industry
  FROM current_pay p LEFT JOIN firms f USING (company_id)
  LEFT JOIN (SELECT DISTINCT company_id, industry FROM silver_company_industries WHERE industry IS NOT NULL) i USING (company_id)
)
SELECT concat_ws(',', CASE WHEN grouping(industry) = 0 THEN 'industry' END,
                 CASE WHEN grouping(company_size_label) = 0 THEN 'company_size_label' END,
                 CASE WHEN grouping(formatted_work_type) = 0 THEN 'formatted_work_type' END,
                 CASE WHEN grouping(formatted_experience_level) = 0 THEN 'formatted_experience_level' END) AS grouped_by,
       industry, company_size_label, formatted_work_type, formatted_experience_level,
       count(DISTINCT job_id) AS postings,
       list_avg(list_transform(list(DISTINCT {'job': job_id, 'annual': annual}), lambda x: x.annual)) AS mean_annual_pay
FROM placed GROUP BY CUBE (industry, company_size_label, formatted_work_type, formatted_experience_level)
""".lstrip())

COMPANY_PROFILES = _with(_CURRENT, _CURRENT_PAY, _SC, _SCI, _SCS, _SJS, _SB, _FIRMS, (
    "sizes", EMPLOYEE_COUNTS_LATEST), (
    "skills", """
SELECT company_id, list(skill_abr ORDER BY n DESC, skill_abr) AS skills FROM (
  SELECT company_id, skill_abr, count(DISTINCT job_id) AS n FROM current_pay JOIN silver_job_skills USING (job_id)
  WHERE skill_abr IS NOT NULL GROUP BY ALL) GROUP BY company_id"""), (
    "offered", """
SELECT company_id, list(benefit_type ORDER BY n DESC, benefit_type) AS benefits FROM (
  SELECT company_id, benefit_type, count(DISTINCT job_id) AS n FROM current_pay JOIN silver_benefits USING (job_id)
  GROUP BY ALL) GROUP BY company_id"""), body=f"""
SELECT f.company_id, company_name, company_size_label, employee_count,
       coalesce((SELECT list(DISTINCT industry ORDER BY industry) FROM silver_company_industries i
                 WHERE i.company_id = f.company_id AND industry IS NOT NULL), []) AS industries,
       coalesce((SELECT list(DISTINCT {_fold('speciality')} ORDER BY {_fold('speciality')}) FROM silver_company_specialities i
                 WHERE i.company_id = f.company_id AND speciality IS NOT NULL), []) AS specialities,
       (SELECT count(*) FROM current_pay p WHERE p.company_id = f.company_id) AS postings,
       (SELECT avg(annual) FROM current_pay p WHERE p.company_id = f.company_id) AS mean_annual_pay,
       coalesce(skills, []) AS skills, coalesce(benefits, []) AS benefits
FROM firms f LEFT JOIN sizes USING (company_id) LEFT JOIN skills USING (company_id) LEFT JOIN offered USING (company_id)
""")

REFERENCE_SQL.update({"posting_cube": POSTING_CUBE, "company_profiles": COMPANY_PROFILES})

APPROX_TOP_SKILLS = _with(_SJS, body="""
SELECT skill_abr, count(*) AS rows_estimate FROM silver_job_skills WHERE skill_abr IS NOT NULL
GROUP BY skill_abr HAVING count(*) >= 0.05 * (SELECT count(*) FROM silver_job_skills WHERE skill_abr IS NOT NULL)
""")

SKILL_CLUSTERS = f"""
WITH RECURSIVE silver_job_skills AS ({SILVER_JOB_SKILLS}),
job_skill_sets AS ({_JOB_SKILL_SETS[1]}),
n_jobs AS (SELECT count(DISTINCT job_id) AS j FROM silver_job_skills WHERE job_id IS NOT NULL),
per_skill AS (SELECT skill_abr, count(*) AS n FROM job_skill_sets GROUP BY 1),
pairs AS (
  SELECT a.skill_abr AS sa, b.skill_abr AS sb, count(*) AS jobs
  FROM job_skill_sets a JOIN job_skill_sets b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr GROUP BY 1, 2
),
links AS (
  SELECT sa, sb FROM pairs
  JOIN per_skill pa ON pa.skill_abr = sa JOIN per_skill pb ON pb.skill_abr = sb CROSS JOIN n_jobs
  WHERE jobs >= 5 AND jobs >= 0.001 * j AND CAST(jobs AS HUGEINT) * j >= 2 * CAST(pa.n AS HUGEINT) * pb.n
),
edges AS (SELECT sa AS src, sb AS dst FROM links UNION SELECT sb, sa FROM links),
reach(node, comp) AS (
  SELECT skill_abr, skill_abr FROM per_skill
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node
),
components AS (SELECT node, min(comp) AS cluster FROM reach GROUP BY node)
SELECT node AS skill_abr, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM components
"""

REFERENCE_SQL.update({})

MONTHLY_REMOTE_SHARE = _with(_SP, body="""
SELECT CAST(date_trunc('month', original_listed_time) AS DATE) AS month, count(*) AS postings,
       count(CASE WHEN remote_allowed THEN 1 END) AS remote_yes,
       count(CASE WHEN remote_allowed THEN 1 END) / count(*) AS remote_share
FROM silver_job_postings GROUP BY 1
""")

REFERENCE_SQL.update({"monthly_remote_share": MONTHLY_REMOTE_SHARE})

PAY_BY_STATE = _with(_SP, body=f"""
SELECT nullif(regexp_extract(location, '^(?s:.*, )?([A-Z]{{2}})$', 1), '') AS state, count(*) AS postings,
       avg({_ANNUAL}) AS mean_annual, min({_ANNUAL}) AS min_annual, max({_ANNUAL}) AS max_annual
FROM silver_job_postings WHERE currency = 'USD' AND {_ANNUAL} IS NOT NULL
GROUP BY 1 ORDER BY postings DESC, state ASC NULLS LAST
""")

REFERENCE_SQL.update({"pay_by_state": PAY_BY_STATE})

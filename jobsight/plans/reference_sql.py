"""Reference SQL (DuckDB) for the queries whose result SQL can state.

Each constant is one self-contained query over the tables registered as
views under their own names (``postings``, ``stem_lookup``, ...).  The tests
run them in DuckDB and compare with the Spark jobs.  Queries that need NFKC
normalisation (DuckDB has none), approximate answers, trained models or
written output have no entry.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it, for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\pZ]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(col: str) -> str:
    # Accepted date texts read as UTC timestamps; anything else is null.
    frac = (
        f"to_microseconds(CAST(rpad(substr(regexp_extract({col}, '\\.(\\d+)', 1), 1, 6), 6, '0') AS BIGINT))"
    )
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|\\+00:00)?') "
        f"THEN try_strptime(replace(substr({col}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') + {frac} "
        f"WHEN regexp_full_match({col}, '\\d{{8}}') THEN try_strptime({col}, '%Y%m%d') END)"
    )


def _days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


_AGE = _days(_ts("date_acquired"), _ts("expired_date"))

# Postings with period, occupation codes, place hygiene and post_age.
POSTINGS_CTE = f"""
p0 AS (
  SELECT * REPLACE (nullif(city, '') AS city),
    nullif(zipcode, '') AS zip,
    CAST(try_strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01', '%Y-%m-%d') AS DATE) AS period,
    coalesce(classifications_onet_code_25, classifications_onet_code, '') AS onet_raw,
    CASE WHEN expired = 1 THEN {_AGE} END AS post_age
  FROM postings),
p1 AS (SELECT *, regexp_replace(onet_raw, '[^0-9.\\-]', '', 'g') AS onet_norm FROM p0),
p AS (SELECT *, split_part(onet_norm, '.', 1) AS soc_code FROM p1),
stem AS (
  SELECT regexp_replace(soc_code, '[^0-9\\-]', '', 'g') AS soc_code, stem_group, education,
    (stem_group IS NOT NULL AND lower(stem_group) NOT IN ('non-stem', 'non stem')) AS is_stem,
    education IS NOT NULL AS is_educator
  FROM stem_lookup),
stem_codes AS (SELECT DISTINCT soc_code FROM stem WHERE is_stem AND soc_code <> ''),
cohort AS (SELECT * FROM p WHERE soc_code IN (SELECT soc_code FROM stem_codes)),
zones AS (SELECT DISTINCT job_zone FROM job_zone_lookup WHERE job_zone IS NOT NULL)
"""

# One row per cohort row and complete geography level.
_LEVELS = """
SELECT period, 'state' AS geo_level, state, NULL::VARCHAR AS city, NULL::VARCHAR AS zip, {cols} FROM {src} WHERE state IS NOT NULL
UNION ALL
SELECT period, 'city', state, city, NULL, {cols} FROM {src} WHERE state IS NOT NULL AND city IS NOT NULL
UNION ALL
SELECT period, 'zip', state, NULL, zip, {cols} FROM {src} WHERE state IS NOT NULL AND zip IS NOT NULL
"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {POSTINGS_CTE}{(', ' + extra) if extra else ''}\n{body}"


HOURLY_PAY_RANGE_SQL = """
WITH f AS (
  SELECT *, CASE upper(parameters_salary_unit)
    WHEN 'HOURLY' THEN 1.0 WHEN 'HOUR' THEN 1.0
    WHEN 'DAILY' THEN 1.0 / 8 WHEN 'DAY' THEN 1.0 / 8
    WHEN 'WEEKLY' THEN 1.0 / 40 WHEN 'WEEK' THEN 1.0 / 40
    WHEN 'BIWEEKLY' THEN 1.0 / 80
    WHEN 'MONTHLY' THEN 1.0 / 173.3333 WHEN 'MONTH' THEN 1.0 / 173.3333
    WHEN 'YEARLY' THEN 1.0 / 2080 WHEN 'YEAR' THEN 1.0 / 2080 WHEN 'ANNUAL' THEN 1.0 / 2080
  END::DOUBLE AS factor FROM postings)
SELECT job_id, source_file, parameters_salary_min * factor AS pay_min_hr,
  parameters_salary_max * factor AS pay_max_hr FROM f
"""

HOURLY_PAY_MIDPOINT_SQL = f"""
WITH f AS (
  SELECT *, CASE lower({_strip('parameters_salary_unit')})
    WHEN 'hour' THEN 1 WHEN 'hourly' THEN 1 WHEN 'hr' THEN 1 WHEN 'h' THEN 1
    WHEN 'day' THEN 8 WHEN 'daily' THEN 8 WHEN 'd' THEN 8
    WHEN 'week' THEN 40 WHEN 'weekly' THEN 40 WHEN 'wk' THEN 40 WHEN 'w' THEN 40
    WHEN 'month' THEN 4.33 * 40 WHEN 'monthly' THEN 4.33 * 40 WHEN 'mo' THEN 4.33 * 40 WHEN 'm' THEN 4.33 * 40
    WHEN 'year' THEN 2080 WHEN 'annual' THEN 2080 WHEN 'annually' THEN 2080 WHEN 'yr' THEN 2080 WHEN 'y' THEN 2080
  END::DOUBLE AS hours,
  coalesce((parameters_salary_min + parameters_salary_max) / 2.0, parameters_salary_min, parameters_salary_max) AS amount
  FROM postings)
SELECT job_id, source_file, CASE WHEN amount / hours < 0 THEN 0.0 ELSE amount / hours END AS hourly_pay FROM f
"""

SCAN_POSTINGS_SQL = """
SELECT job_id, date_compiled, date_acquired, expired, expired_date, state, city, zipcode,
       classifications_onet_code, classifications_onet_code_25, title, description, ghostjob,
       jobclass, parameters_salary_min, parameters_salary_max, parameters_salary_unit,
       requirements_min_education, requirements_experience, requirements_license,
       application_company, source_file
FROM postings
"""

COMPACT_OCCUPATION_CODE_SQL = """
WITH f AS (SELECT *, regexp_replace(regexp_replace(classifications_onet_code, '[^0-9.]', '', 'g'), '\\.+$', '') AS c FROM postings)
SELECT job_id, source_file,
  CASE WHEN regexp_full_match(c, '[0-9]{6}') OR length(c) > 6 THEN c END AS onet_code_normalized FROM f
"""

GHOST_FLAG_SQL = f"""
SELECT job_id, source_file, ghostjob,
  coalesce(lower({_strip('ghostjob')}) IN ('true', 'yes', 'y', '1')
    OR TRY_CAST(lower({_strip('ghostjob')}) AS DOUBLE) = 1, false) AS is_ghost_job
FROM postings
"""

REMOTE_FLAG_SQL = f"""
SELECT job_id, source_file, remote_flag,
  coalesce(lower({_strip('remote_flag')}) IN ('1', 'true', 'yes', 'remote'), false) AS is_remote_job
FROM postings
"""

CLEAN_EXPERIENCE_LICENSE_SQL = f"""
SELECT job_id, source_file,
  nullif(lower({_strip('requirements_experience')}), '') AS experience_clean,
  nullif(lower({_strip('requirements_license')}), '') AS license_clean
FROM postings
"""

WORK_MODE_FLAGS_SQL = """
SELECT job_id, source_file,
  coalesce(regexp_matches(lower(jobclass), 'remote|work from home|telecommute|telework|virtual'), false)
  OR coalesce(regexp_matches(lower(description), 'remote|work from home|telecommute|telework|virtual'), false) AS is_remote,
  coalesce(regexp_matches(lower(jobclass), 'onsite|on-site|in person|in-office|office'), false)
  OR coalesce(regexp_matches(lower(description), 'onsite|on-site|in person|in-office|office'), false) AS is_onsite
FROM postings
"""

CLEAN_STEM_LOOKUP_SQL = """
SELECT regexp_replace(soc_code, '[^0-9\\-]', '', 'g') AS soc_code, stem_group, education,
  (stem_group IS NOT NULL AND lower(stem_group) NOT IN ('non-stem', 'non stem')) AS is_stem,
  education IS NOT NULL AS is_educator
FROM stem_lookup
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT point_id, x, y FROM regression_points
WHERE point_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
"""

STEM_COHORT_SQL = _with("SELECT job_id, source_file, soc_code FROM cohort")

EDUCATOR_COHORT_SQL = _with(
    "SELECT job_id, source_file, soc_code FROM p WHERE soc_code IN "
    "(SELECT soc_code FROM stem WHERE is_educator AND soc_code <> '')"
)

JOIN_STEM_GROUPS_SQL = _with(
    "SELECT p.job_id, p.source_file, p.soc_code, s.stem_group, s.education FROM p "
    "LEFT JOIN (SELECT * FROM stem WHERE soc_code <> '') s ON p.soc_code = s.soc_code"
)

JOIN_JOB_ZONES_SQL = _with(
    "SELECT p.job_id, p.source_file, p.onet_norm, z.job_zone FROM p "
    "LEFT JOIN (SELECT * FROM job_zone_lookup WHERE code <> '') z ON p.onet_norm = z.code"
)

JOIN_STATE_FIPS_SQL = """
SELECT p.job_id, p.source_file, p.state, f.fips_code FROM postings p
LEFT JOIN state_fips f ON p.state = f.state_abbr
"""

OCCUPATION_CODES_SQL = _with("SELECT job_id, source_file, onet_raw, onet_norm, soc_code FROM p")

TEXT_GEO_HYGIENE_SQL = """
SELECT job_id, source_file, coalesce(title, '') AS title, coalesce(description, '') AS description,
  nullif(city, '') AS city, nullif(zipcode, '') AS zip FROM postings
"""

OPEN_SEEN_DATES_SQL = f"""
WITH t AS (SELECT job_id, source_file, {_ts('date_compiled')} AS compiled_ts,
  {_ts('date_acquired')} AS acquired_ts, {_ts('expired_date')} AS expired_ts FROM postings)
SELECT job_id, source_file, compiled_ts, acquired_ts, expired_ts,
  CAST(coalesce(acquired_ts, compiled_ts) AS DATE) AS ymd_open, CAST(compiled_ts AS DATE) AS ymd_seen FROM t
"""

POST_AGE_SQL = f"""
SELECT job_id, source_file, CASE WHEN expired = 1 THEN {_AGE} END AS post_age FROM postings
"""

POSTING_AGE_CLAMPED_SQL = f"""
WITH t AS (SELECT job_id, source_file, {_AGE} AS d FROM postings)
SELECT job_id, source_file, CASE WHEN d < 0 THEN 0 ELSE d END AS posting_age_days FROM t
"""

GHOST_JOB_VIEWS_SQL = f"""
SELECT 'regional' AS view, job_id, source_file, ghostjob FROM postings
UNION ALL
SELECT 'national', job_id, source_file, ghostjob FROM postings
WHERE NOT coalesce(lower({_strip('ghostjob')}) IN ('true', 'yes', 'y', '1')
    OR TRY_CAST(lower({_strip('ghostjob')}) AS DOUBLE) = 1, false)
"""

POSTINGS_BY_FILE_PATTERN_SQL = """
SELECT job_id, source_file, title FROM postings WHERE contains(source_file, '2023-')
"""

GEO_POSTINGS_SQL = _with(
    "SELECT period, geo_level, state, city, zip, count(*) AS postings_seen FROM lv "
    "GROUP BY ALL",
    "lv AS (" + _LEVELS.format(cols="job_id", src="cohort") + ")",
)


def _zero_filled(rows_cte: str, category: str, categories_sql: str, extra_filter: str = "") -> str:
    """Brute-force zero fill: places x categories, left-joined to counts."""
    return _with(
        f"""SELECT pl.period, pl.geo_level, pl.state, pl.city, pl.zip, c.{category},
  coalesce(n.postings, 0) AS postings
FROM places pl CROSS JOIN cats c
LEFT JOIN counts n ON n.period = pl.period AND n.geo_level = pl.geo_level
  AND n.state IS NOT DISTINCT FROM pl.state AND n.city IS NOT DISTINCT FROM pl.city
  AND n.zip IS NOT DISTINCT FROM pl.zip AND n.{category} = c.{category}""",
        f"""rows AS ({rows_cte}),
lv AS ({_LEVELS.format(cols=category, src='rows')}),
places AS (SELECT DISTINCT period, geo_level, state, city, zip FROM lv {extra_filter}),
cats AS ({categories_sql}),
counts AS (SELECT period, geo_level, state, city, zip, {category}, count(*) AS postings FROM lv GROUP BY ALL)""",
    )


GEO_STEM_PIVOT_SQL = _zero_filled(
    "SELECT c.*, s.stem_group FROM p c JOIN stem s ON c.soc_code = s.soc_code AND s.is_stem AND s.soc_code <> ''",
    "stem_group",
    "SELECT DISTINCT stem_group FROM stem WHERE is_stem",
)

GEO_JOB_ZONE_PIVOT_SQL = _zero_filled(
    "SELECT c.*, z.job_zone FROM cohort c JOIN job_zone_lookup z ON c.onet_norm = z.code WHERE z.job_zone IS NOT NULL",
    "job_zone",
    "SELECT job_zone FROM zones",
)

GEO_EDUCATOR_PIVOT_SQL = _zero_filled(
    "SELECT c.*, s.education FROM p c JOIN stem s ON c.soc_code = s.soc_code AND s.education IS NOT NULL AND s.soc_code <> ''",
    "education",
    "SELECT DISTINCT education FROM stem_lookup WHERE education IS NOT NULL",
)


def _zero_filled_age(rows_cte: str, category: str, categories_sql: str) -> str:
    return _with(
        f"""SELECT pl.period, pl.geo_level, pl.state, pl.city, pl.zip, c.{category},
  coalesce(n.median_post_age, 0.0) AS median_post_age, coalesce(n.mean_post_age, 0.0) AS mean_post_age
FROM places pl CROSS JOIN cats c
LEFT JOIN stats n ON n.period = pl.period AND n.geo_level = pl.geo_level
  AND n.state IS NOT DISTINCT FROM pl.state AND n.city IS NOT DISTINCT FROM pl.city
  AND n.zip IS NOT DISTINCT FROM pl.zip AND n.{category} = c.{category}""",
        f"""rows AS (SELECT * FROM ({rows_cte}) WHERE post_age IS NOT NULL),
lv AS ({_LEVELS.format(cols=category + ', post_age', src='rows')}),
places AS (SELECT DISTINCT period, geo_level, state, city, zip FROM lv),
cats AS ({categories_sql}),
stats AS (SELECT period, geo_level, state, city, zip, {category},
  median(post_age)::DOUBLE AS median_post_age, avg(post_age)::DOUBLE AS mean_post_age FROM lv GROUP BY ALL)""",
    )


GEO_STEM_AGE_PIVOT_SQL = _zero_filled_age(
    "SELECT c.*, s.stem_group FROM p c JOIN stem s ON c.soc_code = s.soc_code AND s.is_stem AND s.soc_code <> ''",
    "stem_group",
    "SELECT DISTINCT stem_group FROM stem WHERE is_stem",
)

GEO_JOB_ZONE_AGE_PIVOT_SQL = _zero_filled_age(
    "SELECT c.*, z.job_zone FROM cohort c JOIN job_zone_lookup z ON c.onet_norm = z.code WHERE z.job_zone IS NOT NULL",
    "job_zone",
    "SELECT job_zone FROM zones",
)

GEO_EDUCATOR_AGE_PIVOT_SQL = _zero_filled_age(
    "SELECT c.*, s.education FROM p c JOIN stem s ON c.soc_code = s.soc_code AND s.education IS NOT NULL AND s.soc_code <> ''",
    "education",
    "SELECT DISTINCT education FROM stem_lookup WHERE education IS NOT NULL",
)

OCCUPATION_COUNTS_SQL = _with("SELECT period, onet_norm, count(*) AS postings FROM cohort GROUP BY ALL")

OCCUPATION_JOB_ZONE_PIVOT_SQL = _with(
    """SELECT o.period, o.onet_norm, z.job_zone, coalesce(n.postings, 0) AS postings
FROM (SELECT DISTINCT period, onet_norm FROM zoned) o CROSS JOIN zones z
LEFT JOIN (SELECT period, onet_norm, job_zone, count(*) AS postings FROM zoned GROUP BY ALL) n
  ON n.period = o.period AND n.onet_norm = o.onet_norm AND n.job_zone = z.job_zone""",
    "zoned AS (SELECT c.period, c.onet_norm, z.job_zone FROM cohort c JOIN job_zone_lookup z "
    "ON c.onet_norm = z.code WHERE z.job_zone IS NOT NULL)",
)

CREDENTIAL_COUNTS_SQL = _with(
    """SELECT period, credential, value, count(*) AS postings FROM (
  SELECT period, 'education' AS credential, coalesce(nullif(requirements_min_education, ''), 'Unspecified') AS value FROM cohort
  UNION ALL SELECT period, 'experience', coalesce(nullif(requirements_experience, ''), 'Unspecified') FROM cohort
  UNION ALL SELECT period, 'license', coalesce(nullif(requirements_license, ''), 'Unspecified') FROM cohort)
GROUP BY ALL"""
)

_PRICED = """priced AS (
  SELECT *, parameters_salary_min * f AS pay_min_hr, parameters_salary_max * f AS pay_max_hr FROM (
    SELECT *, CASE upper(parameters_salary_unit)
      WHEN 'HOURLY' THEN 1.0 WHEN 'HOUR' THEN 1.0 WHEN 'DAILY' THEN 1.0 / 8 WHEN 'DAY' THEN 1.0 / 8
      WHEN 'WEEKLY' THEN 1.0 / 40 WHEN 'WEEK' THEN 1.0 / 40 WHEN 'BIWEEKLY' THEN 1.0 / 80
      WHEN 'MONTHLY' THEN 1.0 / 173.3333 WHEN 'MONTH' THEN 1.0 / 173.3333
      WHEN 'YEARLY' THEN 1.0 / 2080 WHEN 'YEAR' THEN 1.0 / 2080 WHEN 'ANNUAL' THEN 1.0 / 2080 END::DOUBLE AS f
    FROM cohort))"""

PAY_BY_OCCUPATION_SQL = _with(
    """SELECT period, onet_norm, count(job_id) AS n_with_pay, median(pay_min_hr) AS median_min_hr,
  median(pay_max_hr) AS median_max_hr
FROM priced WHERE pay_min_hr IS NOT NULL OR pay_max_hr IS NOT NULL GROUP BY ALL""",
    _PRICED,
)

_HTF_STATS = "count(*) AS hard_to_fill_count, avg(post_age)::DOUBLE AS avg_posting_age, median(post_age)::DOUBLE AS median_posting_age"

HARD_TO_FILL_SQL = _with(
    f"SELECT period, onet_norm, {_HTF_STATS} FROM cohort WHERE expired = 1 AND post_age >= 30 "
    "GROUP BY ALL HAVING count(*) >= 10"
)

_HTF_GEO = """htf_rows AS (
  SELECT period, 'state' AS geo_level, state AS geo, onet_norm, post_age FROM cohort WHERE expired = 1 AND post_age >= 30 AND state IS NOT NULL
  UNION ALL SELECT period, 'city', city, onet_norm, post_age FROM cohort WHERE expired = 1 AND post_age >= 30 AND city IS NOT NULL
  UNION ALL SELECT period, 'zip', zip, onet_norm, post_age FROM cohort WHERE expired = 1 AND post_age >= 30 AND zip IS NOT NULL),
htf AS (SELECT period, geo_level, geo, onet_norm, """ + _HTF_STATS + """ FROM htf_rows GROUP BY ALL HAVING count(*) >= 10)"""

HARD_TO_FILL_BY_GEO_SQL = _with("SELECT * FROM htf", _HTF_GEO)

_TOP = _HTF_GEO + """,
top AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY period, geo_level, geo
  ORDER BY hard_to_fill_count DESC, onet_norm ASC) AS rn FROM htf) WHERE rn = 1)"""

TOP_OCCUPATION_PER_GEO_SQL = _with("SELECT * FROM top", _TOP)

HTF_MAP_TABLE_SQL = _with(
    """SELECT t.period, a.area_level, a.statefp, a.stusps, a.zcta5, t.onet_norm, t.hard_to_fill_count
FROM top t JOIN state_fips f ON t.geo = f.state_abbr
JOIN boundary_areas a ON a.area_level = 'state' AND a.statefp = f.fips_code
WHERE t.geo_level = 'state' AND t.geo NOT IN ('GU', 'AS', 'VI', 'MP')
UNION ALL
SELECT t.period, a.area_level, a.statefp, a.stusps, a.zcta5, t.onet_norm, t.hard_to_fill_count
FROM top t JOIN boundary_areas a ON a.area_level = 'zip' AND a.zcta5 = t.geo
WHERE t.geo_level = 'zip'""",
    _TOP,
)

POSTING_AGE_TRENDS_SQL = _with(
    f"""SELECT period, CAST(date_trunc('month', a) AS DATE) AS month, avg(post_age)::DOUBLE AS avg_posting_age,
  median(post_age)::DOUBLE AS median_posting_age, count(*) AS postings_count
FROM (SELECT *, {_ts('date_acquired')} AS a FROM cohort) WHERE post_age IS NOT NULL AND a IS NOT NULL GROUP BY ALL"""
)

_NATIONAL = f"""national AS (
  SELECT *, CAST(coalesce({_ts('date_acquired')}, {_ts('date_compiled')}) AS DATE) AS ymd_open FROM cohort
  WHERE NOT coalesce(lower({_strip('ghostjob')}) IN ('true', 'yes', 'y', '1')
    OR TRY_CAST(lower({_strip('ghostjob')}) AS DOUBLE) = 1, false))"""

DAILY_OCCUPATION_SERIES_SQL = _with(
    "SELECT period, ymd_open, onet_norm, count(*) AS postings FROM national WHERE ymd_open IS NOT NULL GROUP BY ALL",
    _NATIONAL,
)

DAILY_TOTAL_SERIES_SQL = _with(
    "SELECT period, ymd_open, count(*) AS postings FROM national WHERE ymd_open IS NOT NULL GROUP BY ALL",
    _NATIONAL,
)

TOP_N_SQL = _with(
    """SELECT period, dimension, CAST(rank AS INTEGER) AS rank, value, postings FROM (
  SELECT *, row_number() OVER (PARTITION BY period, dimension ORDER BY postings DESC, value ASC) AS rank FROM (
    SELECT period, dimension, value, count(*) AS postings FROM (
      SELECT period, 'state' AS dimension, state AS value FROM cohort
      UNION ALL SELECT period, 'onet_norm', onet_norm FROM cohort
      UNION ALL SELECT period, 'application_company', application_company FROM cohort)
    WHERE value IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""
)

QA_SAMPLE_SQL = _with(
    f"""SELECT period, job_id, ymd_open, state, city, zip, onet_norm, title FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY job_id ASC NULLS FIRST, ymd_open ASC NULLS FIRST,
    state ASC NULLS FIRST, city ASC NULLS FIRST, zip ASC NULLS FIRST, onet_norm ASC NULLS FIRST,
    title ASC NULLS FIRST) AS rn
  FROM (SELECT *, CAST(coalesce({_ts('date_acquired')}, {_ts('date_compiled')}) AS DATE) AS ymd_open FROM cohort))
WHERE rn <= 25"""
)

# ------------------------------------------------------------------ summary cells

_DATED = """dated AS (
  SELECT *, CAST(strptime(regexp_extract(source_path, '(20\\d{2}-(0[1-9]|1[0-2]))', 1) || '-01', '%Y-%m-%d') AS DATE) AS period,
    regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\\.csv$', '') AS source
  FROM summary_cells WHERE regexp_extract(source_path, '(20\\d{2}-(0[1-9]|1[0-2]))', 1) <> '')"""


def _conform(col: str) -> str:
    base = f"replace(lower({_strip(col)}), ' ', '_')"
    return (
        f"(CASE {base} WHEN 'place' THEN 'city' WHEN 'zipcode' THEN 'zip' WHEN 'zip_code' THEN 'zip' "
        f"WHEN 'postal_code' THEN 'zip' ELSE {base} END)"
    )


_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    return f"(CASE WHEN regexp_matches({_strip(col)}, {_NUM}) THEN TRY_CAST({_strip(col)} AS DOUBLE) END)"


_STACKED = _DATED + f""",
stacked AS (SELECT source, period, source_path, line_no, {_conform('column_name')} AS "column", cell FROM dated)"""

_MEASURES = f"""measures AS (
  SELECT source, "column" FROM stacked
  WHERE "column" NOT IN ('state', 'city', 'zip', 'onet_norm', 'year', 'month', 'date', 'period', 'day')
  GROUP BY ALL
  HAVING bool_and(coalesce({_strip('cell')} = '', true) OR {_num('cell')} IS NOT NULL))"""


def _rows(cols: list[str], where: str) -> str:
    picks = ", ".join(f"max(CASE WHEN \"column\" = '{c}' THEN cell END) AS \"{c}\"" for c in cols)
    return (
        f"SELECT source, period, source_path, line_no, {picks} FROM stacked WHERE {where} "
        "GROUP BY source, period, source_path, line_no"
    )


DATED_SUMMARY_CELLS_SQL = f"WITH {_DATED} SELECT source_path, period, source, line_no, column_name, cell FROM dated"

CONFORM_COLUMNS_SQL = f"SELECT column_name, {_conform('column_name')} AS conformed FROM (SELECT DISTINCT column_name FROM summary_cells)"

STACK_SUMMARY_FAMILIES_SQL = f"WITH {_STACKED} SELECT source, period, source_path, line_no, \"column\", cell FROM stacked"

SELECT_MEASURES_SQL = f"WITH {_STACKED}, {_MEASURES} SELECT source, \"column\" FROM measures"


def _key(col: str) -> str:
    return f"nullif({_strip(col)}, '')"


MONTHLY_PANEL_SQL = f"""WITH {_STACKED}, {_MEASURES},
rowkeys AS (
  SELECT source, period, source_path, line_no,
    {_key("max(CASE WHEN \"column\" = 'state' THEN cell END)")} AS state,
    {_key("max(CASE WHEN \"column\" = 'city' THEN cell END)")} AS city,
    {_key("max(CASE WHEN \"column\" = 'zip' THEN cell END)")} AS zip
  FROM stacked WHERE starts_with(source, 'by_') GROUP BY source, period, source_path, line_no),
counts AS (SELECT source, period, state, city, zip, count(*) AS row_count FROM rowkeys GROUP BY ALL),
means AS (
  SELECT k.source, k.period, k.state, k.city, k.zip, s."column" AS measure, avg({_num('s.cell')}) AS mean_value
  FROM stacked s JOIN rowkeys k ON s.source_path = k.source_path AND s.line_no = k.line_no
  JOIN measures m ON m.source = s.source AND m."column" = s."column"
  GROUP BY ALL)
SELECT c.source, c.period, c.state, c.city, c.zip, l."column" AS measure, m.mean_value, c.row_count
FROM counts c JOIN measures l ON l.source = c.source
LEFT JOIN means m ON c.source = m.source AND c.period = m.period AND m.measure = l."column"
  AND c.state IS NOT DISTINCT FROM m.state AND c.city IS NOT DISTINCT FROM m.city AND c.zip IS NOT DISTINCT FROM m.zip
"""

MONTHLY_LEVEL_MEANS_SQL = f"""WITH {_STACKED},
r AS ({_rows(['state', 'city', 'zip', 'postings_seen'], "source IN ('by_state_postings_seen', 'by_city_postings_seen', 'by_zip_postings_seen')")})
SELECT period,
  CASE source WHEN 'by_state_postings_seen' THEN 'state' WHEN 'by_city_postings_seen' THEN 'city' ELSE 'zip' END AS level,
  {_key('state')} AS state,
  CASE WHEN source = 'by_city_postings_seen' THEN {_key('city')} END AS city,
  CASE WHEN source = 'by_zip_postings_seen' THEN {_key('zip')} END AS zip,
  avg({_num('postings_seen')}) AS mean_postings_seen, count(*) AS row_count
FROM r GROUP BY ALL
"""

LOCATION_TIMESERIES_SQL = f"""WITH {_STACKED},
k AS (SELECT source_path, line_no, {_strip("max(CASE WHEN \"column\" = 'state' THEN cell END)")} AS location
  FROM stacked WHERE source = 'by_state_STEM_groups' GROUP BY ALL),
per_state AS (
  SELECT s."column" AS metric, k.location, s.period, sum({_num('s.cell')}) AS value
  FROM stacked s JOIN k ON s.source_path = k.source_path AND s.line_no = k.line_no
  WHERE s.source = 'by_state_STEM_groups' AND k.location IS NOT NULL
    AND s."column" NOT IN ('state', 'city', 'zip', 'onet_norm', 'year', 'month', 'date', 'period', 'day')
  GROUP BY ALL)
SELECT metric, location, period, value FROM per_state
UNION ALL SELECT metric, 'TOTAL', period, sum(value) FROM per_state GROUP BY metric, period
UNION ALL SELECT metric, 'AVG', period, avg(value) FROM per_state GROUP BY metric, period
"""

TOTALS_AND_AVERAGES_SQL = f"""WITH {_STACKED},
r AS ({_rows(['state', 'postings_seen'], "source = 'by_state_postings_seen'")}),
d AS (SELECT 'detail' AS summary_type, period, {_strip('state')} AS state, {_num('postings_seen')} AS postings_seen FROM r)
SELECT * FROM d
UNION ALL SELECT 'TOTAL', period, NULL, sum(postings_seen) FROM d GROUP BY period
UNION ALL SELECT 'AVERAGE', period, NULL, avg(postings_seen) FROM d GROUP BY period
"""

_EDU = f"""r AS ({_rows(['requirements_min_education', 'postings'], "source = 'credentials_education_counts'")}),
edu AS (
  SELECT period, translate({_strip('requirements_min_education')}, '‘’', '''''') AS label,
    sum({_num('postings')}) AS postings
  FROM r WHERE requirements_min_education IS NOT NULL GROUP BY ALL)"""

EDUCATION_TIMESERIES_SQL = f"WITH {_STACKED}, {_EDU} SELECT period, label, postings FROM edu"

EDUCATION_SHARES_SQL = f"""WITH {_STACKED}, {_EDU},
kept AS (SELECT *, sum(postings) OVER (PARTITION BY period) AS total FROM edu WHERE label <> 'Unspecified')
SELECT period, label, CASE WHEN total <> 0 THEN round_even(postings * 100.0 / total * 100, 0) / 100 END AS pct FROM kept
"""

TIMESERIES_REPORT_SQL = f"""WITH {_STACKED}, {_MEASURES}, {_EDU},
listed AS (SELECT m.source, m."column" AS measure FROM measures m WHERE starts_with(m.source, 'by_')),
months AS (SELECT DISTINCT source, period FROM stacked),
placed AS (
  SELECT source, period, source_path, line_no, "column" AS place,
    CASE WHEN "column" = 'zip' AND length({_strip('cell')}) < 5 THEN lpad({_strip('cell')}, 5, '0') ELSE {_strip('cell')} END AS label
  FROM stacked WHERE starts_with(source, 'by_') AND "column" IN ('state', 'city', 'zip') AND {_strip('cell')} <> ''),
vals AS (
  SELECT p.source, p.place, p.label, s."column" AS measure, p.period, sum({_num('s.cell')}) AS value
  FROM placed p JOIN stacked s ON s.source_path = p.source_path AND s.line_no = p.line_no
  JOIN listed l ON l.source = p.source AND l.measure = s."column" GROUP BY ALL),
across AS (SELECT source, place, measure, period, sum(value) AS total, avg(value) AS mean FROM vals GROUP BY ALL),
lines AS (
  SELECT DISTINCT p.source, p.place, l.measure, 'place' AS line_type, p.label FROM placed p JOIN listed l USING (source)
  UNION ALL
  SELECT DISTINCT s.source, s."column", l.measure, k.line_type, NULL
  FROM stacked s JOIN listed l USING (source), (VALUES ('TOTAL'), ('AVG')) k(line_type)
  WHERE s."column" IN ('state', 'city', 'zip')),
kept AS (SELECT *, sum(postings) OVER (PARTITION BY period) AS total FROM edu WHERE label <> 'Unspecified'),
series AS (
  SELECT 'education_counts' AS sheet, 'postings' AS measure, label, period, postings AS value FROM edu
  UNION ALL
  SELECT 'education_percentages', 'pct', label, period,
    CASE WHEN total <> 0 THEN round_even(postings * 100.0 / total, 2) END FROM kept)
SELECT l.source || '_by_' || l.place AS sheet, l.measure, l.line_type, l.label, m.period,
  CASE l.line_type WHEN 'place' THEN v.value WHEN 'TOTAL' THEN a.total ELSE a.mean END AS value
FROM lines l JOIN months m USING (source)
LEFT JOIN vals v ON v.source = l.source AND v.place = l.place AND v.measure = l.measure AND v.label = l.label AND v.period = m.period
LEFT JOIN across a ON a.source = l.source AND a.place = l.place AND a.measure = l.measure AND a.period = m.period
UNION ALL
SELECT x.sheet, x.measure, 'label', x.label, m.period, s.value
FROM (SELECT DISTINCT sheet, measure, label FROM series WHERE label IS NOT NULL) x
JOIN months m ON m.source = 'credentials_education_counts'
LEFT JOIN series s ON s.sheet = x.sheet AND s.label = x.label AND s.period = m.period
"""

NATIONAL_MONTHLY_TOTALS_SQL = f"""WITH {_STACKED}, {_MEASURES}
SELECT s.source, s.period, s."column" AS measure, sum({_num('s.cell')}) AS total
FROM stacked s JOIN measures m ON m.source = s.source AND m."column" = s."column"
WHERE starts_with(s.source, 'by_state_') GROUP BY ALL
"""

NATIONAL_MONTHLY_COVERAGE_SQL = f"""WITH {_DATED}
SELECT period, count(DISTINCT (source_path, line_no)) AS row_count FROM dated
WHERE starts_with(source, 'by_state_') GROUP BY period
"""

_YEARLY = f"""r AS ({_rows(['state', 'onet_norm', 'hard_to_fill_count'], "source = 'hard_to_fill_signals_state' AND year(period) = 2023")}),
m AS (
  SELECT {_strip('state')} AS state, {_strip('onet_norm')} AS onet_norm, period, sum({_num('hard_to_fill_count')}) AS n
  FROM r WHERE state IS NOT NULL AND onet_norm IS NOT NULL AND {_num('hard_to_fill_count')} IS NOT NULL GROUP BY ALL),
y AS (SELECT state, onet_norm, sum(n) AS total_htf, avg(n) AS avg_htf FROM m GROUP BY ALL),
stem AS (SELECT regexp_replace(soc_code, '[^0-9\\-]', '', 'g') AS soc_code, stem_group FROM stem_lookup),
yearly AS (
  SELECT y.state, y.onet_norm, s.stem_group, y.total_htf, y.avg_htf FROM y
  LEFT JOIN (SELECT * FROM stem WHERE soc_code <> '') s ON split_part(y.onet_norm, '.', 1) = s.soc_code)"""

YEARLY_HARD_TO_FILL_SQL = f"WITH {_STACKED}, {_YEARLY} SELECT * FROM yearly"

LABEL_TOP_OCCUPATION_SQL = f"""WITH {_STACKED}, {_YEARLY}
SELECT *, first(onet_norm ORDER BY total_htf DESC, onet_norm ASC) OVER (PARTITION BY state) AS top_onet_norm FROM yearly
"""

COMPLETE_GEOGRAPHIES_SQL = f"""WITH {_STACKED}, {_YEARLY},
seen AS (SELECT DISTINCT {_strip('cell')} AS state FROM stacked
  WHERE source = 'by_state_postings_seen' AND year(period) = 2023 AND "column" = 'state' AND cell IS NOT NULL)
SELECT * FROM yearly
UNION ALL
SELECT state, NULL, 'Uncategorized', 0.0, 0.0 FROM seen WHERE state NOT IN (SELECT state FROM yearly)
"""

# ------------------------------------------------------------------ modelling

_FIT = """pts AS (SELECT * FROM regression_points
  WHERE point_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
  regr_count(y, x)::BIGINT AS n FROM pts)"""

FIT_REGRESSION_SQL = f"WITH {_FIT} SELECT slope, intercept, r2, n FROM fit"

SCORE_REGRESSION_SQL = f"""WITH {_FIT}
SELECT point_id, x, y, fit.intercept + fit.slope * x AS pred FROM regression_points, fit
"""

REGRESSION_METRICS_SQL = f"""WITH {_FIT},
s AS (SELECT y, fit.intercept + fit.slope * x AS pred FROM regression_points, fit)
SELECT avg(pred) AS mean_pred, avg((y - pred) * (y - pred)) AS mse FROM s WHERE y IS NOT NULL AND pred IS NOT NULL
"""

_PRED = """pred AS (
  SELECT t.text_id, t.true_tag, t.short_text, t.mentions_cloud,
    CASE WHEN list_max(t.tag_probs) > 0.5 THEN list_position(t.tag_probs, list_max(t.tag_probs)) - 1
      ELSE (SELECT tag_index FROM tag_classes WHERE tag = 'other') END::BIGINT AS pred_index
  FROM tag_scores t),
predicted AS (SELECT p.*, c.tag AS predicted_tag FROM pred p LEFT JOIN tag_classes c ON c.tag_index = p.pred_index)"""

THRESHOLD_PREDICT_SQL = f"WITH {_PRED} SELECT text_id, true_tag, pred_index, predicted_tag FROM predicted"

CLASSIFICATION_METRICS_SQL = f"""WITH {_PRED},
per AS (
  SELECT c.tag AS class,
    coalesce(sum(CASE WHEN p.predicted_tag = c.tag AND p.true_tag = c.tag THEN 1 END), 0)::DOUBLE AS tp,
    coalesce(sum(CASE WHEN p.predicted_tag = c.tag THEN 1 END), 0)::DOUBLE AS pred_n,
    coalesce(sum(CASE WHEN p.true_tag = c.tag THEN 1 END), 0)::DOUBLE AS true_n
  FROM tag_classes c, predicted p GROUP BY c.tag),
m AS (
  SELECT class, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0 END AS precision,
    CASE WHEN true_n > 0 THEN tp / true_n ELSE 0 END AS recall, true_n AS num_samples FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT class, precision, recall, f1, num_samples FROM f
UNION ALL
SELECT 'overall',
  coalesce(sum(precision * num_samples) / nullif(sum(num_samples), 0), 0),
  coalesce(sum(recall * num_samples) / nullif(sum(num_samples), 0), 0),
  coalesce(sum(f1 * num_samples) / nullif(sum(num_samples), 0), 0),
  (SELECT count(*) FROM tag_scores)::DOUBLE
FROM f
"""

SLICE_METRICS_SQL = f"""WITH {_PRED},
s AS (
  SELECT 'short_text' AS slice, (true_tag = predicted_tag)::INT AS ok FROM predicted WHERE short_text
  UNION ALL SELECT 'mentions_cloud', (true_tag = predicted_tag)::INT FROM predicted WHERE mentions_cloud)
SELECT slice, avg(ok)::DOUBLE AS precision, avg(ok)::DOUBLE AS recall, avg(ok)::DOUBLE AS f1, count(*) AS num_samples
FROM s GROUP BY slice
"""


def _latest(col: str) -> str:
    # The smallest value of the latest period that has one.
    age = "-date_diff('day', DATE '0001-01-01', coalesce(period, DATE '0001-01-01'))"
    return f"(min(CASE WHEN {col} <> '' THEN {{'age': {age}, 'value': {col}}} END)).value"


VACANCY_DURATION_SQL = _with(
    """
SELECT soc_code, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY soc_code ORDER BY days) AS open_share
FROM steps""",
    f"""
days AS (SELECT job_id, {_latest('onet_norm')} AS code, bool_or(coalesce(expired = 1, false)) AS closed,
    min({_ts('date_acquired')}::DATE) AS opened, min(CASE WHEN expired = 1 THEN {_ts('expired_date')}::DATE END) AS ended,
    max({_ts('date_compiled')}::DATE) AS seen FROM p GROUP BY job_id),
lengths AS (SELECT split_part(code, '.', 1) AS soc_code, closed,
    greatest(date_diff('day', opened, CASE WHEN closed THEN ended ELSE seen END), 0) AS days,
    opened IS NOT NULL AND CASE WHEN closed THEN ended ELSE seen END IS NOT NULL AS known FROM days),
kept AS (SELECT * FROM lengths WHERE known AND soc_code IN (SELECT soc_code FROM stem_codes)),
steps AS (SELECT a.soc_code, a.days, (SELECT count(*) FROM kept b WHERE b.soc_code = a.soc_code AND b.days >= a.days) AS at_risk,
    count(*) AS closed FROM kept a WHERE closed GROUP BY a.soc_code, a.days)""",
)

HIRING_SPELLS_SQL = _with(
    """
SELECT company, soc_code, state, min(first_day) AS first_day, max(last_day) AS last_day, count(*) AS postings
FROM numbered GROUP BY company, soc_code, state, spell""",
    f"""
dated AS (SELECT *, {_ts('date_acquired')}::DATE AS acquired, {_ts('date_compiled')}::DATE AS compiled FROM p),
found AS (SELECT job_id, lower({_strip(_latest('application_company'))}) AS company,
    split_part({_latest('onet_norm')}, '.', 1) AS soc_code, {_latest('state')} AS state,
    min(least(acquired, compiled)) AS first_day, max(greatest(acquired, compiled)) AS last_day FROM dated GROUP BY job_id),
kept AS (SELECT *, max(last_day) OVER (PARTITION BY company, soc_code, state ORDER BY first_day, job_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM found WHERE company <> '' AND soc_code <> '' AND {_strip('state')} <> '' AND first_day IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR first_day - reached > 30)
    OVER (PARTITION BY company, soc_code, state ORDER BY first_day, job_id ROWS UNBOUNDED PRECEDING) AS spell FROM kept)""",
)

MENDED_PLACES_SQL = f"""
WITH cut AS (SELECT job_id, source_file, {_strip('state')} AS state, nullif({_strip('city')}, '') AS city, {_strip('zipcode')} AS code FROM postings),
zipped AS (SELECT *, CASE WHEN regexp_full_match(code, '[0-9]{{1,5}}') THEN lpad(code, 5, '0')
    WHEN regexp_full_match(code, '[0-9]{{5}}-[0-9]{{4}}') THEN left(code, 5) END AS zip FROM cut),
areas AS (SELECT zcta5, min(stusps) AS stusps FROM boundary_areas WHERE area_level = 'zip' GROUP BY zcta5 HAVING count(DISTINCT stusps) = 1),
placed AS (SELECT z.job_id, z.source_file, z.city, z.zip, f.state_abbr AS listed,
    coalesce(f.state_abbr, a.stusps) AS state FROM zipped z LEFT JOIN areas a ON a.zcta5 = z.zip
    LEFT JOIN (SELECT DISTINCT state_abbr FROM state_fips) f ON f.state_abbr = upper(z.state)),
usual AS (SELECT state, zip, city FROM placed WHERE state IS NOT NULL AND zip IS NOT NULL AND city IS NOT NULL GROUP BY state, zip, city
  QUALIFY row_number() OVER (PARTITION BY state, zip ORDER BY count(*) DESC, city) = 1)
SELECT p.job_id, p.source_file, p.state, coalesce(p.city, u.city) AS city, p.zip,
  p.state IS NOT NULL AND p.listed IS NULL AS state_inferred, p.city IS NULL AND u.city IS NOT NULL AS city_inferred
FROM placed p LEFT JOIN usual u ON u.state = p.state AND u.zip = p.zip
"""

OCCUPATION_TERMS_SQL = _with(
    """
SELECT soc_code, term, count(DISTINCT job_id) AS postings, postings / any_value(c.n) AS share,
  share / (any_value(o.n) / (SELECT count(DISTINCT job_id) FROM cohort)) AS lift
FROM found JOIN (SELECT soc_code, count(DISTINCT job_id) AS n FROM cohort GROUP BY soc_code) c USING (soc_code)
JOIN (SELECT term, count(DISTINCT job_id) AS n FROM found GROUP BY term) o USING (term)
GROUP BY soc_code, term""",
    r"found AS (SELECT job_id, soc_code, unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}+#]+')) AS term FROM cohort)",
)

# Query name -> its reference SQL.
ORACLES = {
    "hourly_pay_range": HOURLY_PAY_RANGE_SQL,
    "hourly_pay_midpoint": HOURLY_PAY_MIDPOINT_SQL,
    "compact_occupation_code": COMPACT_OCCUPATION_CODE_SQL,
    "ghost_flag": GHOST_FLAG_SQL,
    "remote_flag": REMOTE_FLAG_SQL,
    "clean_experience_license": CLEAN_EXPERIENCE_LICENSE_SQL,
    "work_mode_flags": WORK_MODE_FLAGS_SQL,
    "clean_stem_lookup": CLEAN_STEM_LOOKUP_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "stem_cohort": STEM_COHORT_SQL,
    "educator_cohort": EDUCATOR_COHORT_SQL,
    "join_stem_groups": JOIN_STEM_GROUPS_SQL,
    "join_job_zones": JOIN_JOB_ZONES_SQL,
    "join_state_fips": JOIN_STATE_FIPS_SQL,
    "occupation_codes": OCCUPATION_CODES_SQL,
    "text_geo_hygiene": TEXT_GEO_HYGIENE_SQL,
    "open_seen_dates": OPEN_SEEN_DATES_SQL,
    "post_age": POST_AGE_SQL,
    "posting_age_clamped": POSTING_AGE_CLAMPED_SQL,
    "ghost_job_views": GHOST_JOB_VIEWS_SQL,
    "postings_by_file_pattern": POSTINGS_BY_FILE_PATTERN_SQL,
    "scan_postings": SCAN_POSTINGS_SQL,
    "geo_postings": GEO_POSTINGS_SQL,
    "geo_stem_pivot": GEO_STEM_PIVOT_SQL,
    "geo_job_zone_pivot": GEO_JOB_ZONE_PIVOT_SQL,
    "geo_educator_pivot": GEO_EDUCATOR_PIVOT_SQL,
    "geo_stem_age_pivot": GEO_STEM_AGE_PIVOT_SQL,
    "geo_job_zone_age_pivot": GEO_JOB_ZONE_AGE_PIVOT_SQL,
    "geo_educator_age_pivot": GEO_EDUCATOR_AGE_PIVOT_SQL,
    "occupation_counts": OCCUPATION_COUNTS_SQL,
    "occupation_job_zone_pivot": OCCUPATION_JOB_ZONE_PIVOT_SQL,
    "credential_counts": CREDENTIAL_COUNTS_SQL,
    "pay_by_occupation": PAY_BY_OCCUPATION_SQL,
    "hard_to_fill": HARD_TO_FILL_SQL,
    "hard_to_fill_by_geo": HARD_TO_FILL_BY_GEO_SQL,
    "top_occupation_per_geo": TOP_OCCUPATION_PER_GEO_SQL,
    "htf_map_table": HTF_MAP_TABLE_SQL,
    "posting_age_trends": POSTING_AGE_TRENDS_SQL,
    "daily_occupation_series": DAILY_OCCUPATION_SERIES_SQL,
    "daily_total_series": DAILY_TOTAL_SERIES_SQL,
    "top_n": TOP_N_SQL,
    "qa_sample": QA_SAMPLE_SQL,
    "vacancy_duration": VACANCY_DURATION_SQL,
    "hiring_spells": HIRING_SPELLS_SQL,
    "mended_places": MENDED_PLACES_SQL,
    "occupation_terms": OCCUPATION_TERMS_SQL,
    "yearly_hard_to_fill": YEARLY_HARD_TO_FILL_SQL,
    "label_top_occupation": LABEL_TOP_OCCUPATION_SQL,
    "complete_geographies": COMPLETE_GEOGRAPHIES_SQL,
    "fit_regression": FIT_REGRESSION_SQL,
    "score_regression": SCORE_REGRESSION_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "threshold_predict": THRESHOLD_PREDICT_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "slice_metrics": SLICE_METRICS_SQL,
}

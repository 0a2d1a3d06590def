"""Equivalent SQL (DuckDB) for the dimension views."""

from wardline.plans.sql_common import with_silver
from wardline.sources.landing import FEED_COLUMNS

HOSPITAL_CURRENT_SQL = with_silver(
    """
SELECT hospital_id, hospital_name, city,
       CASE WHEN regexp_full_match(bed_count, '[+-]?[0-9]+') THEN TRY_CAST(bed_count AS INTEGER) END AS bed_count, versions
FROM (SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) AS rn,
             count(*) OVER (PARTITION BY hospital_id)::BIGINT AS versions FROM acc_hospital WHERE hospital_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT hospital_id, hospital_name, city,
       CASE WHEN regexp_full_match(bed_count, '[+-]?[0-9]+') THEN TRY_CAST(bed_count AS INTEGER) END, 1::BIGINT
FROM acc_hospital WHERE hospital_id IS NULL
"""
)

_PATIENT_TYPED = """patient_id, first_name, last_name, gender,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       city, sha256(concat_ws('|', first_name, last_name)) AS name_digest"""

PATIENT_CURRENT_SQL = with_silver(
    f"""
SELECT {_PATIENT_TYPED}
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landing_day DESC, src_file DESC, src_line DESC) AS rn
      FROM acc_patient WHERE patient_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT {_PATIENT_TYPED} FROM acc_patient WHERE patient_id IS NULL
"""
)

PATIENT_CHANGE_HISTORY_SQL = with_silver(
    """
, seq AS (SELECT *, struct_pack(first_name, last_name, gender, dob, city) AS t,
                 lag(struct_pack(first_name, last_name, gender, dob, city)) OVER (PARTITION BY patient_id ORDER BY landing_day, src_file, src_line) AS pt,
                 row_number() OVER (PARTITION BY patient_id ORDER BY landing_day, src_file, src_line) AS rn
          FROM acc_patient WHERE patient_id IS NOT NULL),
starts AS (SELECT * FROM seq WHERE rn = 1 OR t IS DISTINCT FROM pt)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version_no, first_name, last_name, gender, dob, city,
       landing_day AS valid_from, lead(landing_day) OVER w AS valid_to, lead(landing_day) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY patient_id) AS is_current
FROM starts WINDOW w AS (PARTITION BY patient_id ORDER BY landing_day, src_file, src_line)
"""
)

PATIENT_VERSION_AT_ADMISSION_SQL = f"""
WITH history AS ({PATIENT_CHANGE_HISTORY_SQL}), visit AS ({with_silver("SELECT visit_id, patient_id, admission_date FROM fact WHERE visit_id IS NOT NULL")})
SELECT v.visit_id, v.patient_id, v.admission_date, h.version_no, h.first_name, h.last_name, h.gender, h.dob, h.city
FROM (SELECT v.*, (SELECT max(version_no) FROM history h WHERE h.patient_id = v.patient_id AND h.valid_from <= v.admission_date) AS last FROM visit v) v
LEFT JOIN history h ON h.patient_id = v.patient_id AND h.version_no = v.last
"""

NAME_DIGEST_COLLISIONS_SQL = with_silver(
    """
SELECT patient_first_last_name_masked, count(DISTINCT patient_id)::BIGINT AS patient_count, min(patient_id) AS sample_patient_id
FROM dim_p WHERE patient_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
"""
)


def _conflicts(feed: str) -> str:
    key, others = FEED_COLUMNS[feed][0], FEED_COLUMNS[feed][1:]
    pack = "struct_pack(" + ", ".join(others) + ")"
    return f"""SELECT '{feed}' AS feed, {key} AS key_value, count(DISTINCT {pack})::BIGINT AS versions, count(*)::BIGINT AS lines,
       arg_min(src_file, struct_pack(landing_day, src_file, src_line)) AS first_file,
       arg_max(src_file, struct_pack(landing_day, src_file, src_line)) AS last_file
FROM acc_{feed} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {pack}) >= 2"""


DIMENSION_KEY_CONFLICTS_SQL = with_silver("\nUNION ALL\n".join(_conflicts(f) for f in ("patient", "hospital", "diagnosis")))

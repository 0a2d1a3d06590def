"""Equivalent DuckDB statements for the jobs in ``release``."""

from wardline.plans.analytics_sql import AGE_BAND_OF_VISIT
from wardline.plans.sql_common import with_silver

_TRAITS = "hospital_id, admission_quarter, age_band, gender_code"

ANONYMISED_VISIT_EXTRACT_SQL = with_silver(
    f"""
, visits AS (
  SELECT patient_id, hospital_id, CAST(date_trunc('quarter', admission_date) AS DATE) AS admission_quarter, {AGE_BAND_OF_VISIT} AS age_band,
         NULLIF(upper(trim(gender)), '') AS gender_code, diagnosis_desc,
         CAST(discharge_date - admission_date AS INTEGER) AS length_of_stay, is_readmission_30d
  FROM flagged WHERE patient_id IS NOT NULL),
counted AS (
  SELECT v.*, n FROM visits v JOIN (SELECT {_TRAITS}, count(DISTINCT patient_id) AS n FROM visits GROUP BY ALL) g
    ON row(v.hospital_id, v.admission_quarter, v.age_band, v.gender_code) IS NOT DISTINCT FROM
       row(g.hospital_id, g.admission_quarter, g.age_band, g.gender_code)),
rest AS (SELECT * REPLACE (NULL::VARCHAR AS hospital_id) FROM counted WHERE n < 5),
rest_sizes AS (SELECT admission_quarter, age_band, gender_code, count(DISTINCT patient_id) AS m FROM rest GROUP BY ALL)
SELECT * EXCLUDE (patient_id, n) FROM counted WHERE n >= 5
UNION ALL
SELECT r.* EXCLUDE (patient_id, n) FROM rest r JOIN rest_sizes s
  ON row(r.admission_quarter, r.age_band, r.gender_code) IS NOT DISTINCT FROM row(s.admission_quarter, s.age_band, s.gender_code)
WHERE m >= 5
"""
)


def _hmac(value: str, key: str) -> str:
    """HMAC-SHA-256 of a text in hex, for keys of up to 64 bytes."""
    inner, outer = (bytes(b ^ pad for b in key.encode().ljust(64, b"\0")).hex() for pad in (0x36, 0x5C))
    return f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({value}))))"


PSEUDONYMISED_VISIT_RELEASE_SQL = with_silver(
    f"""
SELECT {_hmac("patient_id", "trial-key-2")} AS pseudonym, {_hmac("patient_id", "trial-key-1")} AS previous_pseudonym,
       hospital_id, diagnosis_desc, admission_date, discharge_date, cost
FROM fact
"""
)

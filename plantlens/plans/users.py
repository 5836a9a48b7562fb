"""Data-quality queries over the platform user table and the activity log: profiles,
completeness, duplicates, email formats, domain rules, orphans and imputation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators import filters as flt
from plantlens.operators import impute as im
from plantlens.operators import quality as q
from plantlens.sources.tables import load_table

REQUIRED_USER_FIELDS = ["user_id", "full_name", "email"]


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_users")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_columns(users(spark, data_dir))


def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.row_completeness(users(spark, data_dir))


ROW_COMPLETENESS_SQL = """
SELECT round(100.0 * ((user_id IS NOT NULL)::INT + (full_name IS NOT NULL)::INT + (email IS NOT NULL)::INT
             + (role IS NOT NULL)::INT + (age IS NOT NULL)::INT + (signup_date IS NOT NULL)::INT) / 6, 2)
       AS completeness_percent, count(*) AS rows
FROM app_users GROUP BY 1"""


def critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.critical_nulls(users(spark, data_dir), REQUIRED_USER_FIELDS)


CRITICAL_NULLS_SQL = "SELECT * FROM app_users WHERE user_id IS NULL OR full_name IS NULL OR email IS NULL"


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_report(users(spark, data_dir), "user_id",
                              {"name_duplicates": "full_name", "email_duplicates": "email"})


DUPLICATE_REPORT_SQL = """
WITH total AS (SELECT count(*) AS n FROM app_users),
m AS (
  SELECT 'exact_duplicate_rows' AS metric, coalesce(sum(k - 1), 0) AS value
    FROM (SELECT count(*) AS k FROM app_users GROUP BY ALL_COLUMNS_PLACEHOLDER)
  UNION ALL SELECT 'key_duplicates', coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM app_users GROUP BY user_id)
  UNION ALL SELECT 'name_duplicates', coalesce(sum(k) FILTER (WHERE k > 1), 0)
    FROM (SELECT count(*) AS k FROM app_users GROUP BY full_name)
  UNION ALL SELECT 'email_duplicates', coalesce(sum(k) FILTER (WHERE k > 1), 0)
    FROM (SELECT count(*) AS k FROM app_users GROUP BY email))
SELECT metric, CAST(value AS BIGINT) AS value, round(100.0 * value / n, 2) AS percent FROM m, total
""".replace("ALL_COLUMNS_PLACEHOLDER", "user_id, full_name, email, role, age, signup_date")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_keys(users(spark, data_dir), "user_id")


DUPLICATE_KEYS_SQL = "SELECT user_id, count(*) AS occurrences FROM app_users GROUP BY user_id HAVING count(*) > 1"


def email_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.email_validation(users(spark, data_dir))


# Same rules as plantlens.functions.email, in RE2 syntax (no look-ahead): the length
# limits are separate conditions.
_BASIC_RE2 = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_STRICT_RE2 = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,6}"
_STRICT_SQL = (f"(regexp_full_match(email, '{_STRICT_RE2}') AND length(split_part(email, '@', 1)) <= 64 "
               f"AND length(regexp_extract(split_part(email, '@', 2), '^(.*)\\.[A-Za-z]+$', 1)) <= 63)")

EMAIL_VALIDATION_SQL = f"""
SELECT count(*) AS rows, count(email) AS non_null,
       count(*) FILTER (WHERE regexp_full_match(email, '{_BASIC_RE2}')) AS basic_valid,
       count(*) FILTER (WHERE {_STRICT_SQL}) AS strict_valid,
       round(100.0 * count(*) FILTER (WHERE regexp_full_match(email, '{_BASIC_RE2}')) / nullif(count(email), 0), 2) AS basic_rate,
       round(100.0 * count(*) FILTER (WHERE {_STRICT_SQL}) / nullif(count(email), 0), 2) AS strict_rate
FROM app_users"""


def invalid_email_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.invalid_email_reasons(users(spark, data_dir))


INVALID_EMAIL_REASONS_SQL = f"""
SELECT reason, count(*) AS count FROM (
  SELECT CASE WHEN length(email) - length(replace(email, '@', '')) = 0 THEN 'Missing @'
              WHEN length(email) - length(replace(email, '@', '')) > 1 THEN 'Multiple @'
              WHEN NOT regexp_matches(email, '@.+\\..+') THEN
                CASE WHEN NOT contains(split_part(email, '@', 2), '.') THEN 'Missing TLD' ELSE 'Missing domain' END
              ELSE 'Other' END AS reason
  FROM app_users WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_BASIC_RE2}'))
GROUP BY reason"""


def invalid_email_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.invalid_emails(users(spark, data_dir)).select("user_id", "full_name", "email").distinct()


INVALID_EMAIL_USERS_SQL = f"""
SELECT DISTINCT user_id, full_name, email FROM app_users
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_BASIC_RE2}')"""


def invalid_email_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity log rows of users whose email fails the basic format rule."""
    bad = q.invalid_emails(users(spark, data_dir)).select("user_id")
    return flt.rows_matching(load_table(spark, data_dir, "activity_log"), bad, "user_id")


INVALID_EMAIL_ACTIVITY_SQL = f"""
SELECT * FROM activity_log a WHERE a.user_id IN (
  SELECT user_id FROM app_users WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_BASIC_RE2}'))"""


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.orphan_rows(load_table(spark, data_dir, "activity_log"), users(spark, data_dir), "user_id")


ORPHAN_ACTIVITY_SQL = """
SELECT * FROM activity_log a WHERE a.user_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = a.user_id)"""


def rule_violations(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    return q.rule_violations(users(spark, data_dir), "user_id", as_of)


RULE_VIOLATIONS_SQL = """
SELECT DISTINCT user_id, 'invalid_age' AS rule FROM app_users WHERE age IS NULL OR age <= 0 OR age > 110
UNION
SELECT DISTINCT user_id, 'future_signup' FROM app_users
WHERE try_strptime(signup_date, '%Y-%m-%d')::DATE > DATE '2024-04-01'"""


def imputation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.imputation_candidates(users(spark, data_dir))


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.impute_simple(users(spark, data_dir))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    before = users(spark, data_dir)
    return im.imputation_impact(before, im.impute_simple(before))


def imputation_distribution(spark: SparkSession, data_dir: str, col: str = "role", k: int = 10) -> DataFrame:
    before = users(spark, data_dir)
    return im.imputation_distribution(before, im.impute_simple(before), col, k)

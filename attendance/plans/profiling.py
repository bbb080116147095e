"""Profiling and data-quality jobs over the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.operators import checks, profile, sequences
from attendance.plans import common
from attendance.sources.tables import read_extract

# Lead time in days from booking to appointment, unrounded, in the reference SQL.
LEAD_DAYS_SQL = "((epoch_us(AppointmentDay) - epoch_us(ScheduledDay)) / 1e6 / 86400.0)"


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's name and type of the loaded raw table."""
    return checks.load_audit(read_extract(spark, data_dir))


# The loaded table's columns in order, with their Spark type names.
LOADED_COLUMNS = [
    ("AppointmentID", "bigint"), ("PatientId", "double"), ("Clinic", "string"), ("Gender", "string"),
    ("Age", "int"), ("LowIncome", "int"), ("Hypertension", "int"), ("Diabetes", "int"),
    ("SubstanceUseDisorder", "int"), ("Disability", "int"), ("SMSReminder", "int"),
    ("ScheduledDay", "timestamp"), ("AppointmentDay", "timestamp"), ("NoShow", "string"),
]

LOAD_AUDIT_SQL = "SELECT position, column_name, data_type, (SELECT count(*) FROM appointment_extract) AS row_count " \
    "FROM (VALUES " + ", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(LOADED_COLUMNS)) + \
    ") t(position, column_name, data_type)"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column."""
    return checks.null_counts(read_extract(spark, data_dir))


NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) "
    + (f"+ coalesce(count_if(isnan({c})), 0) " if t == "double" else "")
    + "AS null_count FROM appointment_extract" for c, t in LOADED_COLUMNS)


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-range and accepted-set tests on key raw columns."""
    return checks.range_checks(read_extract(spark, data_dir))


RANGE_CHECKS_SQL = """
SELECT column_name, violations, nulls, CASE WHEN violations > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
  SELECT 'Age' AS column_name, coalesce(count_if(Age NOT BETWEEN 0 AND 115), 0) AS violations, coalesce(count_if(Age IS NULL), 0) AS nulls FROM appointment_extract
  UNION ALL SELECT 'LowIncome', coalesce(count_if(LowIncome NOT IN (0, 1)), 0), coalesce(count_if(LowIncome IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'Hypertension', coalesce(count_if(Hypertension NOT IN (0, 1)), 0), coalesce(count_if(Hypertension IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'Diabetes', coalesce(count_if(Diabetes NOT IN (0, 1)), 0), coalesce(count_if(Diabetes IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'SubstanceUseDisorder', coalesce(count_if(SubstanceUseDisorder NOT IN (0, 1)), 0), coalesce(count_if(SubstanceUseDisorder IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'SMSReminder', coalesce(count_if(SMSReminder NOT IN (0, 1)), 0), coalesce(count_if(SMSReminder IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'Disability', coalesce(count_if(Disability NOT BETWEEN 0 AND 4), 0), coalesce(count_if(Disability IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'Gender', coalesce(count_if(Gender NOT IN ('F', 'M')), 0), coalesce(count_if(Gender IS NULL), 0) FROM appointment_extract
  UNION ALL SELECT 'NoShow', coalesce(count_if(NoShow NOT IN ('Yes', 'No')), 0), coalesce(count_if(NoShow IS NULL), 0) FROM appointment_extract
)"""


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-to-mart row counts with one reason per dropped appointment."""
    return checks.reconcile_layer_counts(common.flagged(spark, data_dir))


def eda_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six quality counts on the raw extract, FLAG or OK."""
    return checks.eda_quality_scorecard(read_extract(spark, data_dir))


EDA_QUALITY_SCORECARD_SQL = f"""
WITH c AS (
  SELECT coalesce(count_if(round_even({LEAD_DAYS_SQL}, 2) < 0), 0) AS negative_lead_time,
         coalesce(count_if(Age = 0), 0) AS age_zero, coalesce(count_if(Age < 0), 0) AS age_negative, coalesce(count_if(Age > 110), 0) AS age_over_110,
         count(*) - count(DISTINCT AppointmentID) AS duplicate_appointment_ids,
         coalesce(count_if(Disability > 1), 0) AS disability_over_1
  FROM appointment_extract)
SELECT check_name, count, CASE WHEN count > 0 THEN 'FLAG' ELSE 'OK' END AS status
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE count)"""


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct appointments, duplicates, distinct patients, repeat share."""
    return profile.grain_check(read_extract(spark, data_dir))


GRAIN_CHECK_SQL = """
WITH p AS (SELECT PatientId, count(*) AS n FROM appointment_extract GROUP BY PatientId)
SELECT count(*) AS total_rows, count(DISTINCT AppointmentID) AS distinct_appointments,
       count(*) - count(DISTINCT AppointmentID) AS duplicate_rows,
       (SELECT count(*) FROM p) AS distinct_patients,
       (SELECT coalesce(count_if(n > 1), 0) / count(*) FROM p) AS repeat_patient_share
FROM appointment_extract"""


def unexpected_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gender values outside F and M, NULL included."""
    return checks.unexpected_values(read_extract(spark, data_dir), "Gender", ["F", "M"]).withColumnRenamed(
        "Gender", "gender")


UNEXPECTED_GENDER_VALUES_SQL = """
SELECT Gender AS gender, count(*) AS rows FROM appointment_extract
WHERE Gender IS NULL OR Gender NOT IN ('F', 'M') GROUP BY Gender"""


def fractional_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional patient IDs: rows, share, cast safety, distinct IDs."""
    return profile.fractional_id_audit(read_extract(spark, data_dir))


FRACTIONAL_ID_AUDIT_SQL = """
SELECT coalesce(count_if(PatientId % 1 != 0), 0) AS fractional_rows,
       coalesce(count_if(PatientId % 1 != 0), 0) / count(*) AS fractional_share,
       coalesce(count_if(PatientId % 1 != 0), 0) = 0 AS integer_cast_safe,
       count(DISTINCT PatientId) AS distinct_ids,
       count(DISTINCT CASE WHEN PatientId % 1 != 0 THEN PatientId END) AS distinct_fractional_ids
FROM appointment_extract"""


def repaired_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fractional ID's repaired value and how many whole-ID rows carry it."""
    return profile.repaired_id_matches(read_extract(spark, data_dir))


REPAIRED_ID_MATCHES_SQL = """
WITH f AS (
  SELECT AppointmentID AS appointment_id, PatientId AS raw_patient_id,
         CAST(REPLACE(CAST(PatientId AS VARCHAR), '.', '') AS BIGINT) AS repaired_patient_id
  FROM appointment_extract WHERE PatientId % 1 != 0),
w AS (SELECT PatientId, count(*) AS n FROM appointment_extract WHERE PatientId % 1 = 0 GROUP BY PatientId)
SELECT f.*, coalesce(w.n, 0) AS matching_rows
FROM f LEFT JOIN w ON CAST(f.repaired_patient_id AS DOUBLE) = w.PatientId"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of Age, Disability and lead days."""
    return profile.describe_numeric(read_extract(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"""
WITH v AS (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Disability AS DOUBLE) AS Disability,
                  {LEAD_DAYS_SQL} AS lead_days FROM appointment_extract)
SELECT 'Age' AS column_name, count(Age) AS count, avg(Age) AS mean, stddev_samp(Age) AS stddev, min(Age) AS min,
       quantile_cont(Age, 0.25) AS q25, quantile_cont(Age, 0.5) AS q50, quantile_cont(Age, 0.75) AS q75, max(Age) AS max FROM v
UNION ALL
SELECT 'Disability', count(Disability), avg(Disability), stddev_samp(Disability), min(Disability),
       quantile_cont(Disability, 0.25), quantile_cont(Disability, 0.5), quantile_cont(Disability, 0.75), max(Disability) FROM v
UNION ALL
SELECT 'lead_days', count(lead_days), avg(lead_days), stddev_samp(lead_days), min(lead_days),
       quantile_cont(lead_days, 0.25), quantile_cont(lead_days, 0.5), quantile_cont(lead_days, 0.75), max(lead_days) FROM v"""


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count and most common value of Clinic, Gender and NoShow."""
    return profile.describe_categorical(read_extract(spark, data_dir))


DESCRIBE_CATEGORICAL_SQL = """
WITH s AS (UNPIVOT (SELECT Clinic, Gender, NoShow FROM appointment_extract)
           ON Clinic, Gender, NoShow INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS n FROM s GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS "distinct",
       arg_min(value, (-n, value)) AS top, arg_min(n, (-n, value)) AS freq
FROM f GROUP BY column_name"""


def repeat_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of visits per patient and the repeat-patient warning."""
    return profile.repeat_visit_stats(read_extract(spark, data_dir))


REPEAT_VISIT_STATS_SQL = """
WITH p AS (SELECT PatientId, count(*) AS n FROM appointment_extract GROUP BY PatientId)
SELECT count(*) AS patients, avg(n) AS mean_visits, stddev_samp(n) AS stddev_visits, min(n) AS min_visits,
       quantile_cont(n, 0.5) AS median_visits, max(n) AS max_visits, coalesce(count_if(n > 1), 0) AS repeat_patients,
       coalesce(count_if(n > 1), 0) / count(*) AS repeat_share, coalesce(count_if(n > 1), 0) / count(*) > 0.3 AS warn
FROM p"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies with percentages for gender, clinic, disability and outcome."""
    return profile.value_counts(read_extract(spark, data_dir))


VALUE_COUNTS_SQL = """
WITH s AS (
  SELECT 'Gender' AS column_name, Gender AS value FROM appointment_extract
  UNION ALL SELECT 'Clinic', Clinic FROM appointment_extract
  UNION ALL SELECT 'Disability', CAST(Disability AS VARCHAR) FROM appointment_extract
  UNION ALL SELECT 'NoShow', NoShow FROM appointment_extract)
SELECT column_name, value, count(*) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM appointment_extract) AS pct
FROM s GROUP BY ALL"""


def lead_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded lead times below zero, within the first day and beyond 180 days."""
    return profile.lead_time_quality(read_extract(spark, data_dir))


LEAD_TIME_QUALITY_SQL = f"""
WITH v AS (SELECT round_even({LEAD_DAYS_SQL}, 2) AS d FROM appointment_extract)
SELECT coalesce(count_if(d < 0), 0) AS negative, coalesce(count_if(d >= 0 AND d < 1), 0) AS within_first_day, coalesce(count_if(d > 180), 0) AS over_180
FROM v"""


def lead_time_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of negative, zero and positive lead times."""
    return profile.lead_time_signs(read_extract(spark, data_dir))


LEAD_TIME_SIGNS_SQL = """
WITH v AS (SELECT epoch_us(AppointmentDay) - epoch_us(ScheduledDay) AS m FROM appointment_extract WHERE m IS NOT NULL),
c AS (SELECT coalesce(count_if(m < 0), 0) AS negative, coalesce(count_if(m = 0), 0) AS zero, coalesce(count_if(m > 0), 0) AS positive, count(*) AS n FROM v)
SELECT 'negative' AS sign, negative AS rows, negative / n AS share FROM c
UNION ALL SELECT 'zero', zero, zero / n FROM c
UNION ALL SELECT 'positive', positive, positive / n FROM c"""


def negative_lead_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative leads split into same-date walk-ins and backdated bookings."""
    return profile.negative_lead_breakdown(read_extract(spark, data_dir))


NEGATIVE_LEAD_BREAKDOWN_SQL = """
WITH n AS (SELECT *, CAST(AppointmentDay AS DATE) = CAST(ScheduledDay AS DATE) AS same,
                  epoch_us(ScheduledDay) % 86400000000 = 0 AS midnight
           FROM appointment_extract WHERE AppointmentDay < ScheduledDay)
SELECT count(*) AS negative_rows, coalesce(count_if(same), 0) AS same_date,
       coalesce(count_if(CAST(AppointmentDay AS DATE) < CAST(ScheduledDay AS DATE)), 0) AS backdated,
       coalesce(count_if(same AND midnight), 0) AS same_date_at_midnight, coalesce(count_if(same AND NOT midnight), 0) AS same_date_off_midnight
FROM n"""


def age_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with negative, zero, over-110 and missing ages."""
    return profile.age_quality(read_extract(spark, data_dir))


AGE_QUALITY_SQL = """
SELECT coalesce(count_if(Age < 0), 0) AS age_negative, coalesce(count_if(Age = 0), 0) AS age_zero, coalesce(count_if(Age > 110), 0) AS age_over_110,
       coalesce(count_if(Age IS NULL), 0) AS age_null FROM appointment_extract"""


def age_zero_patient_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients ever recorded at age 0 and their share."""
    return profile.age_zero_patient_share(read_extract(spark, data_dir))


AGE_ZERO_PATIENT_SHARE_SQL = """
SELECT count(DISTINCT PatientId) AS patients, count(DISTINCT CASE WHEN Age = 0 THEN PatientId END) AS matching_patients,
       count(DISTINCT CASE WHEN Age = 0 THEN PatientId END) / count(DISTINCT PatientId) AS share
FROM appointment_extract"""


def age_zero_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw patient IDs ever recorded at age 0."""
    return profile.age_zero_patients(read_extract(spark, data_dir))


AGE_ZERO_PATIENTS_SQL = "SELECT DISTINCT PatientId FROM appointment_extract WHERE Age = 0"


def clinic_volume_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clinics and the coefficient of variation of their volumes."""
    return profile.clinic_volume_skew(read_extract(spark, data_dir))


CLINIC_VOLUME_SKEW_SQL = """
WITH v AS (SELECT Clinic, count(*) AS v FROM appointment_extract GROUP BY Clinic)
SELECT count(*) AS clinics, avg(v) AS mean_volume, stddev_samp(v) / avg(v) AS cv, max(v) AS max_volume,
       min(v) AS min_volume, coalesce(stddev_samp(v) / avg(v) > 1.0, FALSE) AS warn FROM v"""


def anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking each data rule."""
    return profile.anomaly_rows(read_extract(spark, data_dir))


ANOMALY_ROWS_SQL = """
WITH r AS (SELECT *, epoch_us(AppointmentDay) - epoch_us(ScheduledDay) AS m FROM appointment_extract)
SELECT 'fractional_id' AS rule, AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r WHERE PatientId % 1 != 0
UNION ALL SELECT 'age_negative', AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r WHERE Age < 0
UNION ALL SELECT 'age_over_100', AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r WHERE Age > 100
UNION ALL SELECT 'backdated', AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r WHERE m < -86400000000
UNION ALL SELECT 'same_day_negative_off_midnight', AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r
  WHERE CAST(AppointmentDay AS DATE) = CAST(ScheduledDay AS DATE) AND m < 0 AND epoch_us(ScheduledDay) % 86400000000 != 0
UNION ALL SELECT 'disability_2', AppointmentID, PatientId, Age, ScheduledDay, AppointmentDay FROM r WHERE Disability = 2"""


def _histogram_sql(values: str, bins: int, count_name: str = "rows", extra: str = "") -> str:
    """Equal-width histogram SQL over a relation ``v(x)``."""
    return f"""
WITH v AS ({values}),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / (hi - lo) * {bins}) AS INTEGER) + 1, {bins}) END AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / {bins}) AS bin_start,
       CASE WHEN g.bin = {bins} THEN hi ELSE lo + g.bin * ((hi - lo) / {bins}) END AS bin_end,
       coalesce(c.n, 0) AS {count_name}{extra}
FROM range(1, {bins + 1}) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin ORDER BY 1"""


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead days within [−5, 180] in 90 equal bins."""
    return profile.lead_time_histogram(read_extract(spark, data_dir))


LEAD_TIME_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT {LEAD_DAYS_SQL} AS x FROM appointment_extract WHERE {LEAD_DAYS_SQL} BETWEEN -5 AND 180", 90)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages clipped to [−5, 120] in 61 equal bins, with the median age."""
    return profile.age_histogram(read_extract(spark, data_dir))


AGE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(least(greatest(Age, -5), 120) AS DOUBLE) AS x FROM appointment_extract WHERE Age IS NOT NULL", 61,
    extra=", (SELECT CAST(median(x) AS DOUBLE) FROM v) AS median_age")


def visits_per_patient_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per visit count 1–20, larger counts folded into 20."""
    return profile.visits_per_patient_histogram(read_extract(spark, data_dir))


VISITS_PER_PATIENT_HISTOGRAM_SQL = """
WITH p AS (SELECT least(count(*), 20) AS visits FROM appointment_extract GROUP BY PatientId),
c AS (SELECT visits, count(*) AS patients FROM p GROUP BY visits)
SELECT CAST(g.visits AS INTEGER) AS visits, coalesce(c.patients, 0) AS patients
FROM range(1, 21) g(visits) LEFT JOIN c ON c.visits = g.visits ORDER BY 1"""


def visit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day gaps between consecutive visits in 40 equal bins."""
    return sequences.visit_gap_histogram(read_extract(spark, data_dir))


VISIT_GAP_HISTOGRAM_SQL = _histogram_sql("""
SELECT CAST(x AS DOUBLE) AS x FROM (
  SELECT CAST(AppointmentDay AS DATE) - lag(CAST(AppointmentDay AS DATE)) OVER (
           PARTITION BY PatientId ORDER BY AppointmentDay, AppointmentID) AS x
  FROM appointment_extract WHERE AppointmentDay IS NOT NULL) WHERE x IS NOT NULL""", 40, count_name="gaps")


def lead_time_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings more than 24 hours ahead: how many lie beyond 90 days, and the longest."""
    return profile.lead_time_tail(read_extract(spark, data_dir))


LEAD_TIME_TAIL_SQL = """
WITH v AS (SELECT (epoch_us(AppointmentDay) - epoch_us(ScheduledDay)) / 1e6 / 3600.0 AS h FROM appointment_extract)
SELECT count(*) AS rows, coalesce(count_if(h / 24 > 90), 0) AS beyond_90_days, coalesce(count_if(h / 24 > 90), 0) / count(*) AS share,
       max(h / 24) AS max_lead_days FROM v WHERE h > 24"""


def top_bottom_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom ten clinics by volume and by no-show rate."""
    return profile.top_bottom_clinics(read_extract(spark, data_dir))


TOP_BOTTOM_CLINICS_SQL = """
WITH c AS (SELECT Clinic AS clinic_name, count(*) AS visits, 100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) AS rate_pct
           FROM appointment_extract GROUP BY Clinic),
r AS (SELECT *, row_number() OVER (ORDER BY visits DESC, clinic_name) AS tv,
             row_number() OVER (ORDER BY visits ASC, clinic_name) AS bv,
             row_number() OVER (ORDER BY rate_pct DESC, clinic_name) AS tr,
             row_number() OVER (ORDER BY rate_pct ASC, clinic_name) AS br FROM c)
SELECT 'top_volume' AS list, CAST(tv AS INTEGER) AS position, clinic_name, visits, rate_pct FROM r WHERE tv <= 10
UNION ALL SELECT 'bottom_volume', CAST(bv AS INTEGER), clinic_name, visits, rate_pct FROM r WHERE bv <= 10
UNION ALL SELECT 'top_rate', CAST(tr AS INTEGER), clinic_name, visits, rate_pct FROM r WHERE tr <= 10
UNION ALL SELECT 'bottom_rate', CAST(br AS INTEGER), clinic_name, visits, rate_pct FROM r WHERE br <= 10"""


def busiest_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit of the patient with the most visits, in date order."""
    return sequences.busiest_patient_history(read_extract(spark, data_dir))


BUSIEST_PATIENT_HISTORY_SQL = """
WITH top AS (SELECT PatientId FROM appointment_extract GROUP BY PatientId ORDER BY count(*) DESC, PatientId LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY AppointmentDay NULLS LAST, AppointmentID) AS INTEGER) AS position,
       PatientId, AppointmentID, AppointmentDay, Clinic, NoShow
FROM appointment_extract WHERE PatientId = (SELECT PatientId FROM top)"""

"""Attendance, cohort, visit-sequence and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.operators import analysis, dashboard, linkage, reminders, returning, risk, sequences
from attendance.plans import common
from attendance.sources.storage import table_path, write_table
from attendance.sources.tables import read_extract

# Appointments from this day on are scored; the model learns from the ones before.
RISK_SINCE = "2016-05-01"

# First recorded attributes per raw patient, in the reference SQL.
FIRST_ATTRIBUTES_CTE = """
fa AS (
  SELECT PatientId,
         arg_min(Clinic, AppointmentID) FILTER (WHERE Clinic IS NOT NULL) AS Clinic,
         arg_min(Gender, AppointmentID) FILTER (WHERE Gender IS NOT NULL) AS Gender,
         arg_min(Age, AppointmentID) FILTER (WHERE Age IS NOT NULL) AS Age,
         arg_min(LowIncome, AppointmentID) FILTER (WHERE LowIncome IS NOT NULL) AS LowIncome,
         arg_min(Hypertension, AppointmentID) FILTER (WHERE Hypertension IS NOT NULL) AS Hypertension,
         arg_min(Diabetes, AppointmentID) FILTER (WHERE Diabetes IS NOT NULL) AS Diabetes,
         arg_min(SubstanceUseDisorder, AppointmentID) FILTER (WHERE SubstanceUseDisorder IS NOT NULL) AS SubstanceUseDisorder,
         arg_min(Disability, AppointmentID) FILTER (WHERE Disability IS NOT NULL) AS Disability
  FROM appointment_extract GROUP BY PatientId
)"""

BURDEN_SQL = ("CAST(coalesce(LowIncome, 0) + coalesce(Hypertension, 0) + coalesce(Diabetes, 0)"
              " + coalesce(SubstanceUseDisorder, 0) AS INTEGER)")


def no_show_rate_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, no-shows, rate and volume share per clinic on raw rows."""
    return analysis.no_show_rate_by_clinic(read_extract(spark, data_dir))


NO_SHOW_RATE_BY_CLINIC_SQL = """
SELECT Clinic AS clinic_name, count(*) AS visits, coalesce(count_if(NoShow = 'Yes'), 0) AS no_shows,
       100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) AS rate_pct,
       100.0 * count(*) / (SELECT count(*) FROM appointment_extract) AS volume_pct
FROM appointment_extract GROUP BY Clinic"""


def no_show_rate_by_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate with and without a reminder, and overall."""
    return analysis.no_show_rate_by_sms(read_extract(spark, data_dir))


NO_SHOW_RATE_BY_SMS_SQL = """
WITH g AS (SELECT CASE SMSReminder WHEN 1 THEN 'sms' WHEN 0 THEN 'no_sms' END AS group_name, NoShow FROM appointment_extract
           UNION ALL SELECT 'all', NoShow FROM appointment_extract)
SELECT group_name, count(*) AS visits, coalesce(count_if(NoShow = 'Yes'), 0) AS no_shows,
       100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) AS rate_pct,
       100.0 * count(*) / (SELECT count(*) FROM appointment_extract) AS volume_pct
FROM g WHERE group_name IS NOT NULL GROUP BY group_name"""


def flag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate with and without each risk flag and the gap, largest first."""
    return analysis.flag_effect(read_extract(spark, data_dir))


def _flag_effect_part(name: str, cond: str, column: str) -> str:
    return f"""SELECT '{name}' AS flag, coalesce(count_if({cond}), 0) AS flagged_rows,
       100.0 * coalesce(count_if({cond} AND NoShow = 'Yes'), 0) / coalesce(count_if({cond}), 0) AS rate_with_pct,
       100.0 * coalesce(count_if({column} IS NOT NULL AND NOT ({cond}) AND NoShow = 'Yes'), 0)
             / coalesce(count_if({column} IS NOT NULL AND NOT ({cond})), 0) AS rate_without_pct
FROM appointment_extract"""


FLAG_EFFECT_SQL = "SELECT *, rate_with_pct - rate_without_pct AS gap_pp FROM (" + "\nUNION ALL\n".join([
    _flag_effect_part("LowIncome", "LowIncome = 1", "LowIncome"),
    _flag_effect_part("Hypertension", "Hypertension = 1", "Hypertension"),
    _flag_effect_part("Diabetes", "Diabetes = 1", "Diabetes"),
    _flag_effect_part("SubstanceUseDisorder", "SubstanceUseDisorder = 1", "SubstanceUseDisorder"),
    _flag_effect_part("SMSReminder", "SMSReminder = 1", "SMSReminder"),
    _flag_effect_part("disability_any", "Disability > 0", "Disability"),
]) + ") ORDER BY gap_pp DESC"


def segment_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the negative-lead and age-0 low-income segments beside the overall rate."""
    return analysis.segment_vs_overall(read_extract(spark, data_dir))


SEGMENT_VS_OVERALL_SQL = """
WITH s AS (SELECT 'negative_lead' AS segment, NoShow FROM appointment_extract WHERE AppointmentDay < ScheduledDay
           UNION ALL SELECT 'age0_low_income', NoShow FROM appointment_extract WHERE Age = 0 AND LowIncome = 1),
seg AS (SELECT * FROM (VALUES ('negative_lead'), ('age0_low_income')) t(segment))
SELECT seg.segment, count(s.NoShow) AS rows, coalesce(count_if(s.NoShow = 'Yes'), 0) AS no_shows, coalesce(count_if(s.NoShow = 'No'), 0) AS shows,
       CASE WHEN count(s.NoShow) > 0 THEN 100.0 * coalesce(count_if(s.NoShow = 'Yes'), 0) / count(s.NoShow) END AS rate_pct,
       (SELECT 100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) FROM appointment_extract) AS overall_rate_pct
FROM seg LEFT JOIN s USING (segment) GROUP BY seg.segment"""


def no_show_by_profile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per profiling lead bucket and the count of left-out negative leads."""
    return analysis.no_show_by_profile_bucket(read_extract(spark, data_dir))


NO_SHOW_BY_PROFILE_BUCKET_SQL = """
WITH v AS (SELECT round_even((epoch_us(AppointmentDay) - epoch_us(ScheduledDay)) / 1e6 / 86400.0, 2) AS d, NoShow
           FROM appointment_extract),
b AS (SELECT CASE WHEN d > -0.001 AND d <= 0 THEN 'Same-day' WHEN d > 0 AND d <= 7 THEN '1–7d'
                  WHEN d > 7 AND d <= 14 THEN '8–14d' WHEN d > 14 AND d <= 30 THEN '15–30d'
                  WHEN d > 30 AND d <= 60 THEN '31–60d' WHEN d > 60 AND d <= 90 THEN '61–90d'
                  WHEN d > 90 AND d <= 180 THEN '91–180d' WHEN d > 180 AND d <= 9999 THEN '180d+' END AS bucket, NoShow
      FROM v WHERE d >= 0)
SELECT bucket, count(*) AS rows, 100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) AS rate_pct,
       (SELECT coalesce(count_if(d IS NULL OR d < 0), 0) FROM v) AS excluded_negative
FROM b WHERE bucket IS NOT NULL GROUP BY bucket"""


def sms_effect_by_lead_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per reminder lead bucket and SMS status with the pooled bucket rate."""
    return analysis.sms_effect_by_lead_bucket(read_extract(spark, data_dir))


SMS_EFFECT_BY_LEAD_BUCKET_SQL = """
WITH v AS (SELECT (epoch_us(AppointmentDay) - epoch_us(ScheduledDay)) / 1e6 / 3600.0 AS h, SMSReminder = 1 AS sms_sent, NoShow
           FROM appointment_extract),
b AS (SELECT CASE WHEN h / 24 > 1 AND h / 24 <= 3 THEN '1–3d' WHEN h / 24 > 3 AND h / 24 <= 7 THEN '3–7d'
                  WHEN h / 24 > 7 AND h / 24 <= 14 THEN '7–14d' WHEN h / 24 > 14 AND h / 24 <= 30 THEN '14–30d'
                  WHEN h / 24 > 30 AND h / 24 <= 60 THEN '30–60d' WHEN h / 24 > 60 AND h / 24 <= 90 THEN '60–90d'
                  WHEN h / 24 > 90 THEN '90d+' END AS bucket, sms_sent, NoShow FROM v WHERE h > 24),
g AS (SELECT bucket, sms_sent, count(*) AS visits, coalesce(count_if(NoShow = 'Yes'), 0) AS no_shows FROM b GROUP BY ALL)
SELECT bucket, sms_sent, visits, no_shows, 100.0 * no_shows / visits AS rate_pct,
       100.0 * sum(no_shows) OVER (PARTITION BY bucket) / sum(visits) OVER (PARTITION BY bucket) AS pooled_rate_pct
FROM g"""


def sms_by_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among negative leads: outcome percentages per SMS status with a total row."""
    return analysis.sms_by_outcome_crosstab(read_extract(spark, data_dir))


SMS_BY_OUTCOME_CROSSTAB_SQL = """
WITH n AS (SELECT CASE SMSReminder WHEN 0 THEN 'No SMS' WHEN 1 THEN 'SMS' END AS sms_label, NoShow
           FROM appointment_extract WHERE AppointmentDay < ScheduledDay
           UNION ALL SELECT 'Total', NoShow FROM appointment_extract WHERE AppointmentDay < ScheduledDay)
SELECT sms_label, count(*) AS rows, 100.0 * coalesce(count_if(NoShow = 'No'), 0) / count(*) AS pct_show,
       100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) AS pct_no_show
FROM n GROUP BY sms_label"""


def negative_lead_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative leads per clinic and the unweighted mean of clinic percentages."""
    return analysis.negative_lead_by_clinic(read_extract(spark, data_dir))


NEGATIVE_LEAD_BY_CLINIC_SQL = """
WITH c AS (SELECT Clinic AS clinic_name, count(*) AS rows, coalesce(count_if(AppointmentDay < ScheduledDay), 0) AS negative_rows,
                  100.0 * coalesce(count_if(AppointmentDay < ScheduledDay), 0) / count(*) AS negative_pct
           FROM appointment_extract GROUP BY Clinic)
SELECT *, avg(negative_pct) OVER () AS mean_clinic_pct FROM c"""


def first_patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw patient's first recorded value of each attribute."""
    return analysis.first_patient_attributes(read_extract(spark, data_dir))


FIRST_PATIENT_ATTRIBUTES_SQL = f"WITH {FIRST_ATTRIBUTES_CTE} SELECT * FROM fa"


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.first_patient_attributes(read_extract(spark, data_dir))


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with each risk flag, count and percentage."""
    return analysis.flag_prevalence(_patients(spark, data_dir))


FLAG_PREVALENCE_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE}
SELECT flag, patients, 100.0 * patients / (SELECT count(*) FROM fa) AS pct FROM (
  SELECT 'LowIncome' AS flag, coalesce(count_if(LowIncome = 1), 0) AS patients FROM fa
  UNION ALL SELECT 'Hypertension', coalesce(count_if(Hypertension = 1), 0) FROM fa
  UNION ALL SELECT 'Diabetes', coalesce(count_if(Diabetes = 1), 0) FROM fa
  UNION ALL SELECT 'SubstanceUseDisorder', coalesce(count_if(SubstanceUseDisorder = 1), 0) FROM fa)"""


def flag_prevalence_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of patients with each flag by first clinic."""
    return analysis.flag_prevalence_by_clinic(_patients(spark, data_dir))


FLAG_PREVALENCE_BY_CLINIC_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE},
u AS (UNPIVOT (SELECT Clinic, LowIncome, Hypertension, Diabetes, SubstanceUseDisorder FROM fa)
      ON LowIncome, Hypertension, Diabetes, SubstanceUseDisorder INTO NAME flag VALUE v)
SELECT c.Clinic AS clinic_name, f.flag, c.patients,
       100.0 * coalesce(count_if(u.v = 1), 0) / c.patients AS pct
FROM (SELECT Clinic, count(*) AS patients FROM fa GROUP BY Clinic) c
CROSS JOIN (VALUES ('LowIncome'), ('Hypertension'), ('Diabetes'), ('SubstanceUseDisorder')) f(flag)
LEFT JOIN u ON u.Clinic IS NOT DISTINCT FROM c.Clinic AND u.flag = f.flag
GROUP BY c.Clinic, f.flag, c.patients"""


def flag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the risk flags at patient level."""
    return analysis.flag_correlation(_patients(spark, data_dir))


def _corr_sql() -> str:
    cols = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder", "Disability"]
    parts = []
    for a in cols:
        for b in cols:
            parts.append(f"""SELECT '{a}' AS a, '{b}' AS b,
  CASE WHEN stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
       THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM fa""")
    return f"WITH {FIRST_ATTRIBUTES_CTE} " + "\nUNION ALL\n".join(parts)


FLAG_CORRELATION_SQL = _corr_sql()


def burden_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and percentage per burden score."""
    return analysis.burden_distribution(_patients(spark, data_dir))


BURDEN_DISTRIBUTION_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE}
SELECT {BURDEN_SQL} AS burden, count(*) AS patients, 100.0 * count(*) / (SELECT count(*) FROM fa) AS pct
FROM fa GROUP BY 1 ORDER BY 1"""


def no_show_by_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-level no-show rate per patient burden beside the overall rate."""
    return analysis.no_show_by_burden(read_extract(spark, data_dir))


NO_SHOW_BY_BURDEN_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE}
SELECT {BURDEN_SQL.replace('LowIncome', 'fa.LowIncome').replace('Hypertension', 'fa.Hypertension').replace('Diabetes', 'fa.Diabetes').replace('SubstanceUseDisorder', 'fa.SubstanceUseDisorder')} AS burden,
       count(*) AS visits, coalesce(count_if(e.NoShow = 'Yes'), 0) AS no_shows, 100.0 * coalesce(count_if(e.NoShow = 'Yes'), 0) / count(*) AS rate_pct,
       (SELECT 100.0 * coalesce(count_if(NoShow = 'Yes'), 0) / count(*) FROM appointment_extract) AS overall_rate_pct
FROM appointment_extract e JOIN fa USING (PatientId) GROUP BY 1 ORDER BY 1"""


def disability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and percentage per first-recorded disability level."""
    return analysis.disability_distribution(_patients(spark, data_dir))


DISABILITY_DISTRIBUTION_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE}
SELECT Disability AS disability, count(*) AS patients, 100.0 * count(*) / (SELECT count(*) FROM fa) AS pct
FROM fa GROUP BY 1"""


def comorbidity_by_disability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypertension and diabetes percentages per disability level."""
    return analysis.comorbidity_by_disability(_patients(spark, data_dir))


COMORBIDITY_BY_DISABILITY_SQL = f"""WITH {FIRST_ATTRIBUTES_CTE}
SELECT Disability AS disability, count(*) AS patients, 100.0 * coalesce(count_if(Hypertension = 1), 0) / count(*) AS pct_hypertension,
       100.0 * coalesce(count_if(Diabetes = 1), 0) / count(*) AS pct_diabetes
FROM fa WHERE Disability IS NOT NULL GROUP BY 1"""


def age_zero_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rates and mean disability of the ever-age-0 cohort against all other patients."""
    return analysis.age_zero_cohort_comparison(read_extract(spark, data_dir))


AGE_ZERO_COHORT_COMPARISON_SQL = """
WITH c AS (SELECT DISTINCT PatientId FROM appointment_extract WHERE Age = 0),
r AS (SELECT e.*, c.PatientId IS NOT NULL AS cohort FROM appointment_extract e LEFT JOIN c USING (PatientId)),
m AS (UNPIVOT (SELECT cohort, LowIncome, Hypertension, Diabetes, SubstanceUseDisorder, Disability FROM r)
      ON LowIncome, Hypertension, Diabetes, SubstanceUseDisorder, Disability INTO NAME measure VALUE v),
s AS (SELECT measure, round_even(100.0 * avg(v) FILTER (WHERE cohort), 2) AS cohort_value,
             round_even(100.0 * avg(v) FILTER (WHERE NOT cohort), 2) AS rest_value FROM m GROUP BY measure)
SELECT measure, cohort_value, rest_value, cohort_value - rest_value AS gap FROM s"""


def visit_interval_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between consecutive visits per patient, by visit count."""
    return sequences.visit_interval_by_frequency(read_extract(spark, data_dir))


VISIT_INTERVAL_BY_FREQUENCY_SQL = """
WITH p AS (SELECT PatientId, count(*) AS visits,
                  (max(CAST(AppointmentDay AS DATE)) - min(CAST(AppointmentDay AS DATE))) / (count(*) - 1) AS g
           FROM appointment_extract WHERE AppointmentDay IS NOT NULL GROUP BY PatientId HAVING count(*) >= 2)
SELECT visits, count(*) AS patients, avg(g) AS mean_of_mean_gaps FROM p GROUP BY visits ORDER BY visits"""


def two_visit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute drift between the visits of two-visit patients."""
    return sequences.two_visit_drift(read_extract(spark, data_dir))


TWO_VISIT_DRIFT_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY PatientId ORDER BY AppointmentDay NULLS LAST, AppointmentID) AS k,
                  count(*) OVER (PARTITION BY PatientId) AS n FROM appointment_extract),
p AS (SELECT a.PatientId,
             CASE WHEN a.NoShow = 'No' AND b.NoShow = 'Yes' THEN 'show_then_no_show'
                  WHEN a.NoShow = 'No' AND b.NoShow = 'No' THEN 'show_then_show' END AS pattern,
             a.Age IS DISTINCT FROM b.Age AS Age, a.LowIncome IS DISTINCT FROM b.LowIncome AS LowIncome,
             a.Hypertension IS DISTINCT FROM b.Hypertension AS Hypertension, a.Diabetes IS DISTINCT FROM b.Diabetes AS Diabetes,
             a.SubstanceUseDisorder IS DISTINCT FROM b.SubstanceUseDisorder AS SubstanceUseDisorder,
             a.Disability IS DISTINCT FROM b.Disability AS Disability
      FROM o a JOIN o b ON a.PatientId = b.PatientId AND a.k = 1 AND b.k = 2 WHERE a.n = 2),
q AS (SELECT *, Age OR LowIncome OR Hypertension OR Diabetes OR SubstanceUseDisorder OR Disability AS anyc FROM p WHERE pattern IS NOT NULL),
u AS (UNPIVOT q ON Age, LowIncome, Hypertension, Diabetes, SubstanceUseDisorder, Disability INTO NAME attribute VALUE changed)
SELECT pattern, attribute, count(*) AS patients, coalesce(count_if(changed), 0) AS changed, coalesce(count_if(anyc), 0) AS any_changed
FROM u GROUP BY pattern, attribute"""


def visit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent visit pairs more than 20 days apart with attribute changes."""
    return sequences.visit_transitions(read_extract(spark, data_dir))


VISIT_TRANSITIONS_SQL = """
WITH o AS (SELECT *, count(*) OVER (PARTITION BY PatientId) AS n,
                  lag(struct_pack(AppointmentID, AppointmentDay, NoShow, LowIncome, Hypertension, Diabetes,
                                  SubstanceUseDisorder, Disability, Gender)) OVER (
                    PARTITION BY PatientId ORDER BY AppointmentDay NULLS LAST, AppointmentID) AS p
           FROM appointment_extract),
k AS (SELECT *, CASE WHEN p.NoShow = 'Yes' AND NoShow = 'No' THEN 'no_show_then_show'
                     WHEN p.NoShow = 'No' AND NoShow = 'No' THEN 'show_then_show' END AS pattern,
             CAST(CAST(AppointmentDay AS DATE) - CAST(p.AppointmentDay AS DATE) AS INTEGER) AS gap_days FROM o WHERE n >= 3)
SELECT PatientId, p.AppointmentID AS prev_appointment_id, AppointmentID AS appointment_id, pattern,
       CAST(p.AppointmentDay AS DATE) AS prev_date, CAST(AppointmentDay AS DATE) AS date, gap_days,
       (p.LowIncome IS DISTINCT FROM LowIncome OR p.Hypertension IS DISTINCT FROM Hypertension
        OR p.Diabetes IS DISTINCT FROM Diabetes OR p.SubstanceUseDisorder IS DISTINCT FROM SubstanceUseDisorder
        OR p.Disability IS DISTINCT FROM Disability OR p.Gender IS DISTINCT FROM Gender) AS any_change
FROM k WHERE pattern IS NOT NULL AND gap_days > 20"""


def transition_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visit pairs with attribute changes per pattern and gap bucket."""
    return sequences.transition_gap_summary(sequences.visit_transitions(read_extract(spark, data_dir)))


TRANSITION_GAP_SUMMARY_SQL = f"""WITH t AS ({VISIT_TRANSITIONS_SQL}),
m AS (SELECT pattern, max(gap_days) AS max_gap FROM t GROUP BY pattern),
e AS (SELECT t.pattern, t.gap_days, t.any_change, m.max_gap, [30, 60, 90, 120, 180, 365, m.max_gap + 1] AS edges
      FROM t JOIN m USING (pattern)),
b AS (SELECT *, list_max(list_filter(edges, lambda x: x < gap_days)) AS lo,
             list_min(list_filter(edges, lambda x: x >= gap_days)) AS hi FROM e),
l AS (SELECT pattern, max_gap, any_change,
             CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN CAST(lo + 1 AS VARCHAR) || '–' || CAST(hi AS VARCHAR) || 'd' END
               AS bucket FROM b)
SELECT pattern, bucket, count(*) AS pairs, count(*) FILTER (WHERE any_change) AS changed_pairs,
       100.0 * count(*) FILTER (WHERE any_change) / count(*) AS pct_changed, CAST(max_gap AS INTEGER) AS max_gap
FROM l GROUP BY pattern, bucket, max_gap
UNION ALL
SELECT pattern, 'all', count(*), count(*) FILTER (WHERE any_change), 100.0 * count(*) FILTER (WHERE any_change) / count(*),
       CAST(max_gap AS INTEGER)
FROM l GROUP BY pattern, max_gap"""


def clinic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinics with at least 50 visits ranked by no-show rate."""
    return dashboard.clinic_ranking(common.mart(spark, data_dir))


def clinic_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate by clinic, year and quarter for clinics with at least 50 visits."""
    return dashboard.clinic_quarterly_trend(common.mart(spark, data_dir))


def sms_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS against no-SMS rates within levels of low income, age band and lead bucket."""
    return dashboard.sms_effect_by_segment(common.mart(spark, data_dir))


def clinic_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each clinic's patients with each flag, ranked by mean burden."""
    return dashboard.clinic_risk_profile(common.mart(spark, data_dir))


def named_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centrally defined no-show measures per clinic and month."""
    return dashboard.named_measures(common.mart(spark, data_dir))


def weekly_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week moves of more than 3 points in the overall no-show rate."""
    return dashboard.weekly_rate_drift(common.mart(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lead-time quartiles per clinic."""
    return dashboard.approx_lead_time_quantiles(common.mart(spark, data_dir))


def approx_clinic_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per clinic and month."""
    return dashboard.approx_clinic_patient_counts(common.mart(spark, data_dir))


def clinic_expected_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's no-shows against the number its mix of walk-ins and lead times lets one expect."""
    return dashboard.clinic_expected_no_shows(common.mart(spark, data_dir))


def no_show_risk_scores(spark: SparkSession, data_dir: str, since: str = RISK_SINCE) -> DataFrame:
    """How likely each appointment from ``since`` on is to be missed, learnt from the earlier ones."""
    return risk.no_show_risk(common.mart(spark, data_dir), since)


def repaired_id_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether appointments with a repaired patient ID belong to the patient who carries it, with trial claims beside."""
    return linkage.repaired_id_owners(read_extract(spark, data_dir))


def adjusted_reminder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far reminders lower no-shows between appointments alike in lead time, age and conditions."""
    return reminders.adjusted_reminder_effect(common.mart(spark, data_dir))


def returning_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each clinic who came back within eight weeks, from stored daily summaries."""
    summaries = write_table(returning.daily_patients(common.mart(spark, data_dir)), table_path(spark, data_dir, "daily_patients"))
    return returning.returning_patients(summaries)

"""Reference SQL (DuckDB dialect) stating what each query returns.

The statements run over the input tables registered as views under their
names (``applications``, ``contact_attempts``, ``payments``, ...) and are
used by the test suite to check the Spark jobs on whole tables.  They are
written for clarity, not speed: plain windows and joins, one CTE per step.
"""

from __future__ import annotations

_DOUBLES = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE", "CNT_FAM_MEMBERS",
            "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
_APP_COLS = ["SK_ID_CURR", "TARGET", "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_BIRTH",
             "DAYS_EMPLOYED", "CODE_GENDER", "NAME_CONTRACT_TYPE", "AMT_GOODS_PRICE", "CNT_FAM_MEMBERS",
             "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
_PROFILE_COLS = ("SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY, AMT_INCOME_TOTAL, age_years, "
                 "employment_years, CODE_GENDER, NAME_CONTRACT_TYPE, ext_score_avg, dti, CNT_FAM_MEMBERS, "
                 "REGION_RATING_CLIENT, dpd_bucket, risk_tier, call_affinity_score, sms_affinity_score, "
                 "email_affinity_score, preferred_channel, optimal_contact_window")
_OFFER_COLS = _PROFILE_COLS + (", offer_type, discount_pct, urgency_flag, base_response_rate, "
                               "recovery_rate_if_responded, expected_recovery_amt")
_RESULT_COLS = _OFFER_COLS + (", arm, strategy_channel, strategy_window, strategy_offer, "
                              "strategy_response_rate, responded, amount_recovered")


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLES else c


def _rnd(expr: str, digits: int) -> str:
    if digits == 0:
        return f"round_even({expr}, 0)"
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _clip01(expr: str) -> str:
    return f"(CASE WHEN ({expr}) < 0 THEN 0.0 WHEN ({expr}) > 1 THEN 1.0 ELSE ({expr}) END)"


def _uniform(salt: str) -> str:
    return (f"(CAST(('0x' || substr(md5('42:{salt}:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 13)) AS BIGINT)"
            f"::DOUBLE / 4503599627370496::DOUBLE)")


def _erfc(z: str) -> str:
    """erfc by its power series (exact to ~1e-15 for z <= 6; 0 beyond)."""
    return (f"(CASE WHEN ({z}) IS NULL THEN NULL WHEN ({z}) > 6 THEN 0.0 ELSE greatest(0.0, 1 - exp(-({z})*({z})) * "
            f"(SELECT sum(pow(({z}), 2*n+1) / gamma(n + 1.5)) FROM range(0, 120) AS t(n))) END)")


def _chi2(a: str, b: str, c: str, d: str) -> str:
    a, b, c, d = (f"({x})::DOUBLE" for x in (a, b, c, d))
    n = f"({a} + {b} + {c} + {d})"
    den = f"(({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}))"
    ex = f"greatest(0.0, abs({a} * {d} - {b} * {c}) - {n} / 2)"
    return f"(CASE WHEN {den} = 0 THEN NULL ELSE {n} * {ex} * {ex} / {den} END)"


def current_applications_ctes() -> str:
    """Current applications: newest load per borrower; a borrower whose newest
    load holds different rows is left out."""
    cols = ", ".join(_nan_free(c) for c in _APP_COLS)
    return f"""
apps AS (SELECT {cols}, loaded_at FROM applications),
latest AS (SELECT SK_ID_CURR, max(loaded_at) AS t FROM apps GROUP BY SK_ID_CURR),
newest AS (SELECT DISTINCT a.* FROM apps a JOIN latest l ON a.SK_ID_CURR = l.SK_ID_CURR AND a.loaded_at = l.t),
cur AS (SELECT * FROM newest WHERE SK_ID_CURR IN (
          SELECT SK_ID_CURR FROM newest GROUP BY SK_ID_CURR HAVING count(*) = 1))"""


def profiles_ctes(low: float = 0.65, high: float = 0.45, source: str = "cur") -> str:
    """Imputation, cleaning, bucket, affinity, window and tier of ``source`` rows
    (medians always over the current table)."""
    call = (f"0.40::DOUBLE * (age_years / 70) + 0.30::DOUBLE * (1 - ext_score_avg) "
            f"+ 0.30::DOUBLE * {_clip01('dti')}")
    sms = (f"0.50::DOUBLE * (1 - age_years / 70) + 0.30::DOUBLE * ext_score_avg "
           f"+ 0.20::DOUBLE * (1 - {_clip01('dti')})")
    email = (f"0.40::DOUBLE * {_clip01('AMT_INCOME_TOTAL / 200000')} + 0.40::DOUBLE * ext_score_avg "
             f"+ 0.20::DOUBLE * {_clip01('employment_years / 20')}")
    extra = "" if source == "cur" else ", loaded_at"
    head = current_applications_ctes()
    if source != "cur":
        head += f""",
dist AS (SELECT DISTINCT * FROM apps),
{source} AS (SELECT d.* FROM dist d JOIN (
    SELECT SK_ID_CURR, loaded_at FROM dist GROUP BY SK_ID_CURR, loaded_at HAVING count(*) = 1) k
  USING (SK_ID_CURR, loaded_at))"""
    return head + f""",
med AS (SELECT median(EXT_SOURCE_1) AS m1, median(EXT_SOURCE_2) AS m2, median(EXT_SOURCE_3) AS m3,
               median(CNT_FAM_MEMBERS) AS mf, median(AMT_GOODS_PRICE) AS mg FROM cur),
imp AS (SELECT * REPLACE (
          coalesce(EXT_SOURCE_1, (SELECT m1 FROM med)) AS EXT_SOURCE_1,
          coalesce(EXT_SOURCE_2, (SELECT m2 FROM med)) AS EXT_SOURCE_2,
          coalesce(EXT_SOURCE_3, (SELECT m3 FROM med)) AS EXT_SOURCE_3,
          coalesce(CNT_FAM_MEMBERS, (SELECT mf FROM med)) AS CNT_FAM_MEMBERS,
          coalesce(AMT_GOODS_PRICE, (SELECT mg FROM med)) AS AMT_GOODS_PRICE) FROM {source}),
cln AS (SELECT *,
          {_rnd('-DAYS_BIRTH / 365', 1)} AS age_years,
          CASE WHEN DAYS_EMPLOYED > 0 THEN 0.0::DOUBLE ELSE {_rnd('-DAYS_EMPLOYED / 365', 1)} END AS employment_years,
          (coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0))
            / nullif((EXT_SOURCE_1 IS NOT NULL)::INT + (EXT_SOURCE_2 IS NOT NULL)::INT
                     + (EXT_SOURCE_3 IS NOT NULL)::INT, 0) AS ext_score_avg,
          CASE WHEN AMT_INCOME_TOTAL = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN 'inf'::DOUBLE
                                                    WHEN AMT_ANNUITY < 0 THEN '-inf'::DOUBLE END)
               ELSE {_rnd('AMT_ANNUITY / AMT_INCOME_TOTAL', 4)} END AS dti
        FROM imp),
seg AS (SELECT *,
          CASE WHEN TARGET = 0 AND ext_score_avg >= 0.60 THEN 'Current'
               WHEN TARGET = 0 AND ext_score_avg < 0.60 THEN 'DPD_1_30'
               WHEN TARGET = 1 AND ext_score_avg >= 0.50 THEN 'DPD_1_30'
               WHEN TARGET = 1 AND ext_score_avg < 0.50 AND dti <= 0.35 THEN 'DPD_31_60'
               WHEN TARGET = 1 AND ext_score_avg < 0.50 AND dti > 0.35 THEN 'DPD_61_90'
               ELSE 'DPD_1_30' END AS dpd_bucket,
          CASE WHEN ext_score_avg >= {low} THEN 'Low' WHEN ext_score_avg < {high} THEN 'High'
               ELSE 'Medium' END AS risk_tier,
          CASE WHEN employment_years > 3 AND REGION_RATING_CLIENT <= 2 THEN 'Evening (6-8 PM)'
               WHEN employment_years <= 3 OR REGION_RATING_CLIENT = 3 THEN 'Morning (9-11 AM)'
               ELSE 'Afternoon (2-4 PM)' END AS optimal_contact_window,
          {_rnd(call, 4)} AS raw_call, {_rnd(sms, 4)} AS raw_sms, {_rnd(email, 4)} AS raw_email
        FROM cln),
aff AS (SELECT *, coalesce(raw_call, 0) + coalesce(raw_sms, 0) + coalesce(raw_email, 0) AS aff_total FROM seg),
nrm AS (SELECT *,
          {_rnd('raw_call / nullif(aff_total, 0)', 4)} AS call_affinity_score,
          {_rnd('raw_sms / nullif(aff_total, 0)', 4)} AS sms_affinity_score,
          {_rnd('raw_email / nullif(aff_total, 0)', 4)} AS email_affinity_score
        FROM aff),
prof AS (SELECT {_PROFILE_COLS.replace('preferred_channel, ', '')}{extra},
           CASE WHEN call_affinity_score >= greatest(call_affinity_score, sms_affinity_score, email_affinity_score) THEN 'CALL'
                WHEN sms_affinity_score >= greatest(call_affinity_score, sms_affinity_score, email_affinity_score) THEN 'SMS'
                WHEN email_affinity_score >= greatest(call_affinity_score, sms_affinity_score, email_affinity_score) THEN 'EMAIL'
           END AS preferred_channel
         FROM nrm)"""


_MATRIX = """matrix(dpd_bucket, risk_tier, m_offer, m_discount, m_urgent) AS (VALUES
  ('Current', 'Low', 'Payment Reminder', 0, false),
  ('Current', 'Medium', 'Payment Reminder', 0, false),
  ('Current', 'High', 'Early Intervention', 0, true),
  ('DPD_1_30', 'Low', 'Payment Reminder', 0, false),
  ('DPD_1_30', 'Medium', 'Settlement Offer', 5, false),
  ('DPD_1_30', 'High', 'Settlement Offer', 8, true),
  ('DPD_31_60', 'Low', 'Settlement Offer', 5, false),
  ('DPD_31_60', 'Medium', 'Settlement Offer', 10, true),
  ('DPD_31_60', 'High', 'Restructuring Proposal', 0, true),
  ('DPD_61_90', 'Low', 'Settlement Offer', 12, true),
  ('DPD_61_90', 'Medium', 'Restructuring Proposal', 0, true),
  ('DPD_61_90', 'High', 'Legal Warning + Offer', 15, true)),
rates(r_offer, base_response_rate, recovery_rate_if_responded) AS (VALUES
  ('Payment Reminder', 0.45::DOUBLE, 1.00::DOUBLE),
  ('Early Intervention', 0.55::DOUBLE, 0.90::DOUBLE),
  ('Settlement Offer', 0.38::DOUBLE, 0.85::DOUBLE),
  ('Restructuring Proposal', 0.30::DOUBLE, 0.60::DOUBLE),
  ('Legal Warning + Offer', 0.22::DOUBLE, 0.50::DOUBLE))"""


def offers_ctes(low: float = 0.65, high: float = 0.45) -> str:
    return profiles_ctes(low, high) + f""",
{_MATRIX},
off AS (SELECT p.*, coalesce(m.m_offer, 'Payment Reminder') AS offer_type,
               coalesce(m.m_discount, 0)::INT AS discount_pct, coalesce(m.m_urgent, false) AS urgency_flag
        FROM prof p LEFT JOIN matrix m ON p.dpd_bucket = m.dpd_bucket AND p.risk_tier = m.risk_tier),
offr AS (SELECT o.*, r.base_response_rate, r.recovery_rate_if_responded,
           {_rnd('o.AMT_CREDIT * r.recovery_rate_if_responded * (1 - o.discount_pct / 100)', 2)} AS expected_recovery_amt
         FROM off o LEFT JOIN rates r ON o.offer_type = r.r_offer)"""


def results_ctes(low: float = 0.65, high: float = 0.45) -> str:
    rate = ("least(greatest(0.38::DOUBLE * (CASE preferred_channel WHEN 'CALL' THEN 1.15::DOUBLE "
            "WHEN 'SMS' THEN 1.12::DOUBLE ELSE 1.10::DOUBLE END) * 1.20::DOUBLE "
            "+ (CASE WHEN urgency_flag THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END), 0.0), 0.95)")
    return offers_ctes(low, high) + f""",
spl AS (SELECT *,
          CASE WHEN row_number() OVER (PARTITION BY dpd_bucket ORDER BY {_uniform('arm')}, SK_ID_CURR)
                    <= floor(count(*) OVER (PARTITION BY dpd_bucket) * 0.5) THEN 'Treatment' ELSE 'Control' END AS arm
        FROM offr),
stg AS (SELECT *,
          CASE WHEN arm = 'Control' THEN 'CALL' ELSE preferred_channel END AS strategy_channel,
          CASE WHEN arm = 'Control' THEN 'Morning (9-11 AM)' ELSE optimal_contact_window END AS strategy_window,
          CASE WHEN arm = 'Control' THEN 'Payment Reminder' ELSE offer_type END AS strategy_offer,
          CASE WHEN arm = 'Control' THEN 0.38::DOUBLE ELSE {rate} END AS strategy_response_rate
        FROM spl),
smp AS (SELECT *, CASE WHEN {_uniform('response')} < coalesce(least(greatest(strategy_response_rate, 0.0), 1.0), 0.0)
                       THEN 1 ELSE 0 END AS responded FROM stg),
res AS (SELECT {_OFFER_COLS}, arm, strategy_channel, strategy_window, strategy_offer, strategy_response_rate,
               responded::INT AS responded,
               CASE WHEN responded <> 1 THEN 0.0::DOUBLE
                    WHEN arm = 'Control' THEN AMT_CREDIT * 0.90::DOUBLE
                    ELSE expected_recovery_amt END AS amount_recovered
        FROM smp)"""


def accepted_ctes() -> str:
    """Accepted attempts (first delivery per attempt, known borrower, clean channel)."""
    return """
firsts AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY ingested_at) AS rn
             FROM contact_attempts) WHERE rn = 1),
chk AS (SELECT f.*, upper(trim(f.channel)) AS clean_channel,
          CASE WHEN f.SK_ID_CURR IS NULL THEN 'missing_borrower'
               WHEN f.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications WHERE SK_ID_CURR IS NOT NULL)
                 THEN 'unknown_borrower'
               WHEN upper(trim(f.channel)) IS NULL OR upper(trim(f.channel)) NOT IN ('CALL', 'SMS', 'EMAIL')
                 THEN 'bad_channel' END AS reason
        FROM firsts f),
acc AS (SELECT attempt_id, SK_ID_CURR, attempted_at, ingested_at, clean_channel AS channel, offer_type, outcome,
               responded, duration_sec, agent_id, note FROM chk WHERE reason IS NULL)"""


def latest_payments_ctes() -> str:
    return """
pay AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC,
                    CASE status WHEN 'REVERSED' THEN 4 WHEN 'SETTLED' THEN 3 WHEN 'FAILED' THEN 2
                                WHEN 'PENDING' THEN 1 ELSE 0 END DESC) AS rn
          FROM payments) WHERE rn = 1)"""


def observed_ctes() -> str:
    return results_ctes() + "," + accepted_ctes() + "," + latest_payments_ctes() + """,
att AS (SELECT SK_ID_CURR, count(*) AS attempts, max(coalesce(responded, false)::INT) AS resp
        FROM acc GROUP BY SK_ID_CURR),
rec AS (SELECT SK_ID_CURR, sum(amount) AS amt FROM pay WHERE status = 'SETTLED' AND amount > 0
        GROUP BY SK_ID_CURR),
outc AS (SELECT c.SK_ID_CURR, coalesce(a.attempts, 0)::BIGINT AS attempts,
                coalesce(a.resp, 0)::INT AS responded, coalesce(r.amt, 0.0) AS amount_recovered
         FROM cur c LEFT JOIN att a USING (SK_ID_CURR) LEFT JOIN rec r USING (SK_ID_CURR)),
obs AS (SELECT r.* REPLACE (o.responded AS responded, o.amount_recovered AS amount_recovered)
        FROM res r JOIN outc o USING (SK_ID_CURR))"""


def _with(ctes: str, select: str) -> str:
    select = select.strip()
    if select.upper().startswith("WITH "):
        return f"WITH {ctes.strip()},\n{select[5:]}\n"
    return f"WITH {ctes.strip()}\n{select}\n"


def _arm_summary(rel: str) -> str:
    return f"""
SELECT arm, total_borrowers, total_responded, total_recovered_inr, avg_credit_amt, avg_response_rate,
       {_rnd('total_responded / total_borrowers * 100', 2)} AS actual_response_rate_pct,
       {_rnd('total_recovered_inr / total_borrowers', 2)} AS avg_recovery_per_borrower,
       {_rnd('total_recovered_inr / (CASE WHEN total_responded = 0 THEN 1 ELSE total_responded END)', 2)}
         AS contact_efficiency
FROM (SELECT arm, count(*)::BIGINT AS total_borrowers, coalesce(sum(responded), 0)::BIGINT AS total_responded,
             coalesce(sum(amount_recovered), 0)::DOUBLE AS total_recovered_inr, avg(AMT_CREDIT) AS avg_credit_amt,
             avg(strategy_response_rate) AS avg_response_rate
      FROM {rel} WHERE arm IS NOT NULL GROUP BY arm)
ORDER BY arm"""


def _breakdown(rel: str, keys: list[str], arm: str | None, per_head: str) -> str:
    where = " AND ".join([f"{k} IS NOT NULL" for k in keys] + ([f"arm = '{arm}'"] if arm else []))
    k = ", ".join(keys)
    return f"""
SELECT {k}, borrowers, responded, amount_recovered,
       {_rnd('responded / borrowers * 100', 2)} AS response_rate_pct,
       {_rnd('amount_recovered / borrowers', 2)} AS {per_head}
FROM (SELECT {k}, count(*)::BIGINT AS borrowers, coalesce(sum(responded), 0)::BIGINT AS responded,
             coalesce(sum(amount_recovered), 0)::DOUBLE AS amount_recovered
      FROM {rel} WHERE {where} GROUP BY {k})
ORDER BY {k}"""


def _chi_square(rel: str) -> str:
    a = "count(*) FILTER (WHERE arm = 'Control' AND responded = 1)"
    b = "count(*) FILTER (WHERE arm = 'Control' AND coalesce(responded = 1, false) = false)"
    c = "count(*) FILTER (WHERE arm = 'Treatment' AND responded = 1)"
    d = "count(*) FILTER (WHERE arm = 'Treatment' AND coalesce(responded = 1, false) = false)"
    chi = _chi2("a", "b", "c", "d")
    return f"""
SELECT {_rnd('chi2', 4)} AS chi2_statistic, {_rnd('p', 6)} AS p_value, 1 AS degrees_of_freedom,
       p < 0.05 AS significant_at_95, p < 0.01 AS significant_at_99,
       {_rnd('a / nullif(a + b, 0) * 100', 2)} AS control_response_rate_pct,
       {_rnd('c / nullif(c + d, 0) * 100', 2)} AS treatment_response_rate_pct
FROM (SELECT *, {_erfc('sqrt(chi2 / 2)')} AS p
      FROM (SELECT *, {chi} AS chi2
            FROM (SELECT {a}::DOUBLE AS a, {b}::DOUBLE AS b, {c}::DOUBLE AS c, {d}::DOUBLE AS d FROM {rel})))"""


def _pareto(rel: str) -> str:
    return f"""
SELECT dpd_bucket, risk_tier, borrowers, amount_recovered, share AS recovery_share_pct,
       {_rnd('sum(share) OVER (ORDER BY amount_recovered DESC, dpd_bucket, risk_tier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 2)}
         AS cumulative_pct
FROM (SELECT *, {_rnd('amount_recovered / nullif(sum(amount_recovered) OVER (), 0) * 100', 2)} AS share
      FROM (SELECT dpd_bucket, risk_tier, count(*)::BIGINT AS borrowers,
                   coalesce(sum(amount_recovered), 0)::DOUBLE AS amount_recovered
            FROM {rel} WHERE arm = 'Treatment' AND dpd_bucket IS NOT NULL AND risk_tier IS NOT NULL
            GROUP BY dpd_bucket, risk_tier))
ORDER BY amount_recovered DESC, dpd_bucket, risk_tier"""


def _sql_rate(resp: str = "sum(responded)") -> str:
    return _rnd(f"{resp} * 100 / count(*)", 2)


def sql_report_selects(rel: str = "res") -> dict[str, str]:
    """DuckDB statements of the eight SQL readouts (NULL keys sort first)."""
    nf = "NULLS FIRST"
    return {
        "sql_arm_summary": f"""
SELECT arm, count(*)::BIGINT AS total_borrowers, sum(responded)::BIGINT AS total_responded,
       {_sql_rate()} AS response_rate_pct, {_rnd('sum(amount_recovered)', 0)} AS total_recovered,
       {_rnd('sum(amount_recovered) / count(*)', 2)} AS avg_recovery_per_borrower,
       {_rnd('sum(amount_recovered) / nullif(sum(responded), 0)', 2)} AS recovery_per_response
FROM {rel} GROUP BY arm ORDER BY arm {nf}""",
        "sql_lift": f"""
WITH per_arm AS (SELECT arm, {_sql_rate()} AS rate, {_rnd('sum(amount_recovered)', 0)} AS tot
                 FROM {rel} WHERE arm IN ('Control', 'Treatment') GROUP BY arm)
SELECT {_rnd('t.rate - c.rate', 2)} AS response_rate_lift_pp,
       {_rnd('(t.tot - c.tot) / nullif(c.tot, 0) * 100', 2)} AS recovery_lift_pct,
       t.tot - c.tot AS incremental_recovery
FROM per_arm t JOIN per_arm c ON t.arm = 'Treatment' AND c.arm = 'Control'""",
        "sql_recovery_by_dpd": f"""
SELECT arm, dpd_bucket, count(*)::BIGINT AS borrowers, sum(responded)::BIGINT AS responded,
       {_sql_rate()} AS response_rate_pct, {_rnd('sum(amount_recovered)', 0)} AS total_recovered,
       {_rnd('sum(amount_recovered) / count(*)', 2)} AS avg_recovered_per_borrower
FROM {rel} GROUP BY arm, dpd_bucket ORDER BY dpd_bucket {nf}, arm {nf}""",
        "sql_channel_performance": f"""
SELECT strategy_channel, count(*)::BIGINT AS borrowers, sum(responded)::BIGINT AS responded,
       {_sql_rate()} AS response_rate_pct, {_rnd('sum(amount_recovered)', 0)} AS total_recovered,
       {_rnd('sum(amount_recovered) / count(*)', 2)} AS recovery_per_contact
FROM {rel} WHERE arm = 'Treatment' GROUP BY strategy_channel
ORDER BY response_rate_pct DESC NULLS LAST, strategy_channel {nf}""",
        "sql_offer_effectiveness": f"""
SELECT arm, strategy_offer, count(*)::BIGINT AS borrowers, {_sql_rate()} AS response_rate_pct,
       {_rnd('sum(amount_recovered) / count(*)', 2)} AS avg_recovery_per_borrower
FROM {rel} GROUP BY arm, strategy_offer
ORDER BY arm {nf}, avg_recovery_per_borrower DESC NULLS LAST, strategy_offer {nf}""",
        "sql_pareto_top10": f"""
WITH top_seg AS (SELECT dpd_bucket, risk_tier, count(*)::BIGINT AS borrowers,
                    {_rnd('sum(amount_recovered)', 0)} AS total_recovered
             FROM {rel} WHERE arm = 'Treatment' GROUP BY dpd_bucket, risk_tier),
g AS (SELECT *, sum(total_recovered) OVER () AS g FROM top_seg)
SELECT dpd_bucket, risk_tier, borrowers, total_recovered,
       {_rnd('total_recovered * 100 / nullif(g, 0)', 2)} AS share_pct,
       {_rnd(f'sum(total_recovered * 100 / nullif(g, 0)) OVER (ORDER BY total_recovered DESC NULLS LAST, dpd_bucket {nf}, risk_tier {nf} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 2)} AS cumulative_pct
FROM g ORDER BY total_recovered DESC NULLS LAST, dpd_bucket {nf}, risk_tier {nf} LIMIT 10""",
        "sql_timing_effectiveness": f"""
SELECT strategy_window, count(*)::BIGINT AS borrowers, {_sql_rate()} AS response_rate_pct,
       {_rnd('sum(amount_recovered) / count(*)', 2)} AS recovery_per_contact
FROM {rel} WHERE arm = 'Treatment' GROUP BY strategy_window
ORDER BY response_rate_pct DESC NULLS LAST, strategy_window {nf}""",
        "sql_risk_tier_breakdown": f"""
SELECT arm, risk_tier, count(*)::BIGINT AS borrowers, {_sql_rate()} AS response_rate_pct,
       {_rnd('sum(amount_recovered)', 0)} AS total_recovered
FROM {rel} GROUP BY arm, risk_tier ORDER BY risk_tier {nf}, arm {nf}""",
    }


def _observed_breakdown(key_expr: str, key: str) -> str:
    return f"""
SELECT arm, {key}, sum(n)::BIGINT AS attempts, count(*)::BIGINT AS borrowers, sum(yes)::BIGINT AS responded_attempts,
       {_rnd('sum(yes) / sum(n) * 100', 2)} AS response_rate_pct
FROM (SELECT SK_ID_CURR, {key_expr} AS {key}, count(*) AS n, count(*) FILTER (WHERE responded) AS yes
      FROM acc GROUP BY ALL) p
JOIN res USING (SK_ID_CURR)
GROUP BY arm, {key} ORDER BY arm, {key}"""


_HOUR_WINDOW = ("CASE WHEN hour(attempted_at) IN (9, 10) THEN 'Morning (9-11 AM)' "
                "WHEN hour(attempted_at) IN (14, 15) THEN 'Afternoon (2-4 PM)' "
                "WHEN hour(attempted_at) IN (18, 19) THEN 'Evening (6-8 PM)' ELSE 'Other' END")


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB statement returning the query's rows."""
    q: dict[str, str] = {}
    cur = current_applications_ctes()
    q["scan_applications"] = "SELECT " + ", ".join(_nan_free(c) for c in _APP_COLS) + " FROM applications"
    q["applications_upsert"] = _with(cur, "SELECT * FROM cur")
    q["application_conflicts"] = _with(cur, """
SELECT SK_ID_CURR, loaded_at, 'conflicting_rows_in_newest_load' AS reason
FROM newest GROUP BY SK_ID_CURR, loaded_at HAVING count(*) > 1""")
    prof = profiles_ctes()
    q["impute_median"] = _with(prof, "SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, "
                                     "CNT_FAM_MEMBERS, AMT_GOODS_PRICE FROM imp")
    q["clean_applications"] = _with(prof, "SELECT SK_ID_CURR, age_years, employment_years, ext_score_avg, dti FROM cln")
    q["dpd_bucket"] = _with(prof, "SELECT SK_ID_CURR, dpd_bucket FROM seg")
    q["channel_affinity"] = _with(prof, "SELECT SK_ID_CURR, call_affinity_score, sms_affinity_score, "
                                        "email_affinity_score, preferred_channel FROM prof")
    q["contact_window"] = _with(prof, "SELECT SK_ID_CURR, optimal_contact_window FROM seg")
    q["risk_tier"] = _with(prof, "SELECT SK_ID_CURR, ext_score_avg, risk_tier FROM seg")
    q["borrower_profiles"] = _with(prof, f"SELECT {_PROFILE_COLS} FROM prof")
    q["bucket_distribution"] = _with(prof, "SELECT dpd_bucket, count(*)::BIGINT AS count FROM prof "
                                           "WHERE dpd_bucket IS NOT NULL GROUP BY dpd_bucket ORDER BY count DESC, dpd_bucket")
    off = offers_ctes()
    q["borrower_offers"] = _with(off, f"SELECT {_OFFER_COLS} FROM offr")
    q["assign_offer"] = _with(off, "SELECT SK_ID_CURR, dpd_bucket, risk_tier, offer_type, discount_pct, urgency_flag, "
                                   "base_response_rate, recovery_rate_if_responded, expected_recovery_amt FROM offr")
    q["offer_distribution"] = _with(off, "SELECT dpd_bucket, offer_type, count(*)::BIGINT AS count FROM offr "
                                         "WHERE dpd_bucket IS NOT NULL AND offer_type IS NOT NULL "
                                         "GROUP BY ALL ORDER BY dpd_bucket, offer_type")
    q["probability_sample"] = _with(off, f"""
SELECT SK_ID_CURR, p, CASE WHEN {_uniform('response')} < p THEN 1 ELSE 0 END AS flag
FROM (SELECT SK_ID_CURR, coalesce(least(greatest(base_response_rate, 0.0), 1.0), 0.0) AS p FROM offr)""")
    q["expected_recovery_by_segment"] = _with(off, """
SELECT dpd_bucket, risk_tier, offer_type, count(*)::BIGINT AS borrowers, sum(AMT_CREDIT) AS credit_total,
       sum(expected_recovery_amt) AS expected_recovery_total,
       sum(expected_recovery_amt) / nullif(sum(AMT_CREDIT), 0) AS recovery_ratio
FROM offr GROUP BY ALL ORDER BY expected_recovery_total DESC, dpd_bucket NULLS FIRST, risk_tier NULLS FIRST,
         offer_type NULLS FIRST""")
    res = results_ctes()
    q["stratified_split"] = _with(res, "SELECT SK_ID_CURR, dpd_bucket, arm FROM res")
    q["experiment_results"] = _with(res, f"SELECT {_RESULT_COLS} FROM res")
    q["experiment_run"] = q["experiment_results"]
    q["stage_roundtrip"] = q["experiment_results"]
    q["bi_export"] = _with(res, """
SELECT SK_ID_CURR, arm, dpd_bucket, risk_tier, preferred_channel, optimal_contact_window, offer_type, discount_pct,
       urgency_flag, strategy_channel, strategy_window, strategy_offer, strategy_response_rate, responded, AMT_CREDIT,
       amount_recovered, expected_recovery_amt, age_years, employment_years, dti, ext_score_avg, CODE_GENDER,
       NAME_CONTRACT_TYPE, REGION_RATING_CLIENT FROM res""")
    q["arm_distribution"] = _with(res, "SELECT arm, count(*)::BIGINT AS count FROM res WHERE arm IS NOT NULL "
                                       "GROUP BY arm ORDER BY count DESC, arm")
    q["arm_summary"] = _with(res, _arm_summary("res"))
    q["arm_lift"] = _with(res + ",\nsm AS (" + _arm_summary("res") + ")", f"""
SELECT {_rnd('t.actual_response_rate_pct - c.actual_response_rate_pct', 2)} AS response_rate_lift_pct,
       {_rnd('(t.total_recovered_inr - c.total_recovered_inr) / nullif(c.total_recovered_inr, 0) * 100', 2)} AS recovery_lift_pct,
       {_rnd('(t.contact_efficiency - c.contact_efficiency) / nullif(c.contact_efficiency, 0) * 100', 2)} AS efficiency_lift_pct,
       {_rnd('t.total_recovered_inr - c.total_recovered_inr', 2)} AS incremental_recovery_inr
FROM (SELECT 1) one LEFT JOIN sm c ON c.arm = 'Control' LEFT JOIN sm t ON t.arm = 'Treatment'""")
    q["chi_square_test"] = _with(res, _chi_square("res"))
    q["experiment_analytics"] = q["chi_square_test"]
    q["recovery_by_dpd"] = _with(res, _breakdown("res", ["arm", "dpd_bucket"], None, "avg_recovered"))
    q["channel_performance"] = _with(res, _breakdown("res", ["strategy_channel"], "Treatment", "recovery_per_contact"))
    q["offer_effectiveness"] = _with(res, _breakdown("res", ["arm", "strategy_offer"], None, "recovery_per_contact"))
    q["timing_analysis"] = _with(res, _breakdown("res", ["strategy_window"], "Treatment", "recovery_per_contact"))
    q["pareto_segments"] = _with(res, _pareto("res"))
    for name, select in sql_report_selects("res").items():
        q[name] = _with(res, select)
    q["lift_by_segment"] = _with(res, f"""
SELECT dpd_bucket, (a + b)::BIGINT AS control_borrowers, (c + d)::BIGINT AS treatment_borrowers,
       cr AS control_rate_pct, tr AS treatment_rate_pct, {_rnd('tr - cr', 2)} AS response_rate_lift_pp,
       {_rnd('chi2', 4)} AS chi2_statistic, {_rnd(_erfc('sqrt(chi2 / 2)'), 6)} AS p_value
FROM (SELECT *, {_chi2('a', 'b', 'c', 'd')} AS chi2, {_rnd('a / nullif(a + b, 0) * 100', 2)} AS cr,
             {_rnd('c / nullif(c + d, 0) * 100', 2)} AS tr
      FROM (SELECT dpd_bucket,
                   count(*) FILTER (WHERE arm = 'Control' AND responded = 1)::DOUBLE AS a,
                   count(*) FILTER (WHERE arm = 'Control' AND coalesce(responded = 1, false) = false)::DOUBLE AS b,
                   count(*) FILTER (WHERE arm = 'Treatment' AND responded = 1)::DOUBLE AS c,
                   count(*) FILTER (WHERE arm = 'Treatment' AND coalesce(responded = 1, false) = false)::DOUBLE AS d
            FROM res WHERE dpd_bucket IS NOT NULL GROUP BY dpd_bucket))
ORDER BY dpd_bucket""")
    q["expected_lift"] = _with(off, """
SELECT count(*)::BIGINT AS borrowers, avg(0.38::DOUBLE) AS control_response_rate, avg(pt) AS treatment_response_rate,
       avg(0.38::DOUBLE * (AMT_CREDIT * 0.90::DOUBLE)) AS control_recovery_per_borrower,
       avg(pt * expected_recovery_amt) AS treatment_recovery_per_borrower,
       (avg(pt * expected_recovery_amt) - avg(0.38::DOUBLE * (AMT_CREDIT * 0.90::DOUBLE)))
         / nullif(avg(0.38::DOUBLE * (AMT_CREDIT * 0.90::DOUBLE)), 0) * 100 AS recovery_lift_pct
FROM (SELECT *, least(greatest(0.38::DOUBLE * (CASE preferred_channel WHEN 'CALL' THEN 1.15::DOUBLE
             WHEN 'SMS' THEN 1.12::DOUBLE ELSE 1.10::DOUBLE END) * 1.20::DOUBLE
             + (CASE WHEN urgency_flag THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END), 0.0), 0.95) AS pt FROM offr)""")
    acc = accepted_ctes()
    q["contact_log_quarantine"] = _with(acc, "SELECT attempt_id, SK_ID_CURR, channel, reason FROM chk WHERE reason IS NOT NULL")
    q["contact_log_ingest"] = _with(acc, "SELECT * FROM acc")
    q["daily_contact_funnel"] = _with(acc, f"""
SELECT attempt_date, channel, attempts, borrowers, responded, unknown_response,
       {_rnd('responded / attempts * 100', 2)} AS response_rate_pct
FROM (SELECT CAST(attempted_at AS DATE) AS attempt_date, channel, count(*)::BIGINT AS attempts,
             count(DISTINCT SK_ID_CURR)::BIGINT AS borrowers, count(*) FILTER (WHERE responded)::BIGINT AS responded,
             count(*) FILTER (WHERE responded IS NULL)::BIGINT AS unknown_response
      FROM acc GROUP BY ALL)
ORDER BY attempt_date, channel""")
    q["channel_affinity_from_logs"] = _with(cur + "," + acc + """,
rates AS (
  SELECT c.SK_ID_CURR,
         (count(*) FILTER (WHERE a.channel = 'CALL' AND a.responded))::DOUBLE
           / nullif(count(*) FILTER (WHERE a.channel = 'CALL'), 0) AS call_rate,
         (count(*) FILTER (WHERE a.channel = 'SMS' AND a.responded))::DOUBLE
           / nullif(count(*) FILTER (WHERE a.channel = 'SMS'), 0) AS sms_rate,
         (count(*) FILTER (WHERE a.channel = 'EMAIL' AND a.responded))::DOUBLE
           / nullif(count(*) FILTER (WHERE a.channel = 'EMAIL'), 0) AS email_rate
  FROM cur c LEFT JOIN (SELECT * FROM acc WHERE responded IS NOT NULL) a USING (SK_ID_CURR)
  GROUP BY c.SK_ID_CURR)""", """
SELECT *, CASE WHEN call_rate >= greatest(call_rate, sms_rate, email_rate) THEN 'CALL'
               WHEN sms_rate >= greatest(call_rate, sms_rate, email_rate) THEN 'SMS'
               WHEN email_rate >= greatest(call_rate, sms_rate, email_rate) THEN 'EMAIL' END AS observed_channel
FROM rates""")
    q["late_event_report"] = f"""
WITH ev AS (
  SELECT 'contact_attempts' AS source, attempted_at AS event_at, ingested_at AS arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY ingested_at) AS rn FROM contact_attempts) WHERE rn = 1
  UNION ALL
  SELECT 'payments', paid_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, status ORDER BY received_at) AS rn FROM payments) WHERE rn = 1)
SELECT source, CAST(event_at AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_at) > 172800000000::BIGINT)::BIGINT AS late_events,
       max((epoch_us(arrived_at) - epoch_us(event_at)) / 3600000000.0) AS max_delay_hours
FROM ev GROUP BY ALL ORDER BY source, event_date"""
    q["payments_ingest"] = _with(latest_payments_ctes(), """
SELECT payment_id, SK_ID_CURR, paid_at, amount, upper(trim(method)) AS method, status, received_at AS status_at FROM pay""")
    q["streaming_recovery_totals"] = _with(latest_payments_ctes(), """
SELECT CAST(paid_at AS DATE) AS paid_date,
       count(*) FILTER (WHERE status = 'SETTLED' AND amount > 0)::BIGINT AS settled_payments,
       coalesce(sum(amount) FILTER (WHERE status = 'SETTLED' AND amount > 0), 0.0) AS settled_amount,
       count(*) FILTER (WHERE status = 'REVERSED')::BIGINT AS reversed_payments
FROM pay GROUP BY ALL ORDER BY paid_date""")
    q["streaming_contact_counts"] = _with(acc, """
SELECT time_bucket(INTERVAL 1 HOUR, attempted_at) AS window_start, channel, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE responded)::BIGINT AS responded
FROM acc WHERE epoch_us(ingested_at) - epoch_us(attempted_at) <= 172800000000::BIGINT
GROUP BY ALL ORDER BY window_start, channel""")
    obs = observed_ctes()
    q["observed_outcomes"] = _with(obs, "SELECT * FROM outc")
    q["experiment_results_observed"] = _with(obs, f"SELECT {_RESULT_COLS} FROM obs")
    q["observed_arm_summary"] = _with(obs, _arm_summary("obs"))
    q["observed_chi_square"] = _with(obs, _chi_square("obs"))
    q["observed_channel_performance"] = _with(obs, _observed_breakdown("channel", "channel"))
    q["observed_timing_analysis"] = _with(obs, _observed_breakdown(_HOUR_WINDOW, "contact_window"))
    q["recovery_per_attempt"] = _with(obs, f"""
SELECT arm, borrowers, attempts, amount_recovered,
       {_rnd('amount_recovered / nullif(attempts, 0)', 2)} AS recovery_per_attempt,
       {_rnd('attempts / borrowers', 4)} AS attempts_per_borrower
FROM (SELECT o.arm, count(*)::BIGINT AS borrowers, coalesce(sum(u.attempts), 0)::BIGINT AS attempts,
             coalesce(sum(o.amount_recovered), 0.0) AS amount_recovered
      FROM obs o LEFT JOIN outc u USING (SK_ID_CURR) WHERE o.arm IS NOT NULL GROUP BY o.arm)
ORDER BY arm""")
    q["streaming_observed_readout"] = _with(obs, f"""
SELECT arm, borrowers, contacted, responded, recovered_amount,
       {_rnd('responded / borrowers * 100', 2)} AS response_rate_pct
FROM (SELECT r.arm, count(*)::BIGINT AS borrowers, count(*) FILTER (WHERE u.attempts > 0)::BIGINT AS contacted,
             count(*) FILTER (WHERE u.responded = 1)::BIGINT AS responded,
             coalesce(sum(u.amount_recovered), 0.0) AS recovered_amount
      FROM res r JOIN outc u USING (SK_ID_CURR) GROUP BY r.arm)
ORDER BY arm""")
    q["duplicate_applications_report"] = _with(cur, """
SELECT SK_ID_CURR, rows, distinct_rows, loads, first_loaded_at, last_loaded_at, conflict
FROM (SELECT SK_ID_CURR, count(*)::BIGINT AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM apps x WHERE x.SK_ID_CURR = a.SK_ID_CURR))::BIGINT AS distinct_rows,
             count(DISTINCT loaded_at)::BIGINT AS loads, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at,
             SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM cur) AS conflict
      FROM apps a GROUP BY SK_ID_CURR HAVING count(*) > 1)
ORDER BY rows DESC, SK_ID_CURR""")
    q["offer_matrix_coverage"] = _with(off, """
SELECT k.dpd_bucket, k.risk_tier, coalesce(m.m_offer, 'Payment Reminder') AS offer_type,
       coalesce(m.m_discount, 0)::INT AS discount_pct, coalesce(m.m_urgent, false) AS urgency_flag,
       coalesce(g.n, 0)::BIGINT AS borrowers, coalesce(g.amt, 0.0) AS expected_recovery_total
FROM (SELECT dpd_bucket, risk_tier FROM matrix UNION SELECT dpd_bucket, risk_tier FROM offr) k
LEFT JOIN matrix m ON k.dpd_bucket IS NOT DISTINCT FROM m.dpd_bucket AND k.risk_tier IS NOT DISTINCT FROM m.risk_tier
LEFT JOIN (SELECT dpd_bucket, risk_tier, count(*) AS n, sum(expected_recovery_amt) AS amt FROM offr GROUP BY ALL) g
  ON k.dpd_bucket IS NOT DISTINCT FROM g.dpd_bucket AND k.risk_tier IS NOT DISTINCT FROM g.risk_tier
ORDER BY k.dpd_bucket, k.risk_tier""")
    q["offer_rules_validation"] = """
WITH lab AS (
  SELECT *,
    CASE lower(trim(dpd_bucket)) WHEN 'current' THEN 'Current' WHEN 'dpd_1_30' THEN 'DPD_1_30'
      WHEN 'dpd_31_60' THEN 'DPD_31_60' WHEN 'dpd_61_90' THEN 'DPD_61_90' END AS b,
    CASE lower(trim(risk_tier)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS t
  FROM offer_rules),
cells AS (SELECT rule_set, b, t, count(DISTINCT (offer_type, discount_pct, urgency_flag)) AS variants,
                 count(*) FILTER (WHERE offer_type IS NOT NULL) AS with_offer
          FROM lab WHERE b IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
per_set AS (SELECT rule_set, count(*)::BIGINT AS rows,
                   count(*) FILTER (WHERE b IS NULL OR t IS NULL)::BIGINT AS unknown_labels,
                   count(*) FILTER (WHERE offer_type IS NULL)::BIGINT AS missing_offers,
                   count(*) FILTER (WHERE discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100)::BIGINT AS bad_discounts
            FROM lab GROUP BY rule_set)
SELECT p.rule_set, rows, unknown_labels, missing_offers, bad_discounts,
       coalesce((SELECT count(*) FROM cells c WHERE c.rule_set = p.rule_set AND variants > 1), 0)::BIGINT AS conflicting_cells,
       coalesce((SELECT count(*) FROM cells c WHERE c.rule_set = p.rule_set AND with_offer > 0), 0)::BIGINT AS covered_cells,
       (12 - coalesce((SELECT count(*) FROM cells c WHERE c.rule_set = p.rule_set AND with_offer > 0), 0))::BIGINT AS missing_cells,
       unknown_labels = 0 AND missing_offers = 0 AND bad_discounts = 0
         AND coalesce((SELECT count(*) FROM cells c WHERE c.rule_set = p.rule_set AND with_offer > 0), 0) = 12 AS valid
FROM per_set p ORDER BY rule_set"""
    _more_reference_queries(q)
    return q


_NUMERIC_PROFILE = ["TARGET", "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED",
                    "AMT_GOODS_PRICE", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2",
                    "EXT_SOURCE_3"]
_NUMERIC_RAW = _NUMERIC_PROFILE + ["SK_ID_CURR"]


def _quality_select(c: str) -> str:
    is_double = c in _DOUBLES
    present = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if is_double else c
    numeric = c in _NUMERIC_RAW
    sentinel = {"DAYS_EMPLOYED": "count(*) FILTER (WHERE DAYS_EMPLOYED = 365243)",
                "AMT_INCOME_TOTAL": "count(*) FILTER (WHERE AMT_INCOME_TOTAL = 0)"}.get(c, "0")
    return f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {present} IS NULL)::BIGINT AS missing,
       {f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0"}::BIGINT AS nan_values,
       count(DISTINCT {present})::BIGINT AS distinct_values,
       {f"min({present})::DOUBLE" if numeric else "NULL::DOUBLE"} AS min_value,
       {f"max({present})::DOUBLE" if numeric else "NULL::DOUBLE"} AS max_value,
       ({sentinel})::BIGINT AS sentinel_values
FROM applications"""


def _collections_queries(q: dict[str, str]) -> None:
    def pct(part: str, whole: str) -> str:
        return _rnd(f"{part}::DOUBLE / {whole} * 100", 2)

    q["agent_performance"] = _with(accepted_ctes(), f"""
SELECT *, {pct("connected", "attempts")} AS connect_rate_pct, {pct("responded", "attempts")} AS response_rate_pct,
       {pct("promises", "attempts")} AS promise_rate_pct
FROM (SELECT agent_id, count(*) AS attempts, count(*) FILTER (outcome IN ('CONNECTED', 'PROMISE_TO_PAY', 'REFUSED')) AS connected,
             count(*) FILTER (responded) AS responded, count(*) FILTER (outcome = 'PROMISE_TO_PAY') AS promises
      FROM acc WHERE channel = 'CALL' AND agent_id IS NOT NULL GROUP BY agent_id)""")
    q["promise_to_pay_kept"] = _with(accepted_ctes() + "," + latest_payments_ctes(), f"""
SELECT *, {pct("kept", "promises")} AS kept_rate_pct
FROM (SELECT channel, offer_type, count(*) AS promises, count(*) FILTER (EXISTS (
               SELECT 1 FROM pay p WHERE p.SK_ID_CURR = a.SK_ID_CURR AND p.status = 'SETTLED' AND p.amount > 0
               AND p.paid_at BETWEEN a.attempted_at AND a.attempted_at + INTERVAL 168 HOUR)) AS kept
      FROM acc a WHERE outcome = 'PROMISE_TO_PAY' GROUP BY channel, offer_type)""")
    q["contact_plan"] = _with(offers_ctes() + "," + accepted_ctes() + """,
scores AS (SELECT SK_ID_CURR, unnest(['CALL', 'SMS', 'EMAIL']) AS channel, unnest([1, 2, 3]) AS place,
                  unnest([call_affinity_score, sms_affinity_score, email_affinity_score]) AS score FROM offr),
best AS (SELECT SK_ID_CURR, channel FROM scores s WHERE NOT EXISTS (
           SELECT 1 FROM acc a WHERE a.SK_ID_CURR = s.SK_ID_CURR AND a.channel = s.channel
           AND a.outcome IN ('OPTED_OUT', 'WRONG_NUMBER', 'BOUNCED'))
         QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY score DESC NULLS LAST, place) = 1)""", """
SELECT o.SK_ID_CURR, b.channel, o.optimal_contact_window AS contact_window, o.offer_type, o.discount_pct, o.urgency_flag,
       o.expected_recovery_amt
FROM offr o LEFT JOIN best b USING (SK_ID_CURR)""")
    q["plan_adherence"] = _with(results_ctes() + "," + accepted_ctes(), f"""
SELECT *, {pct("responded_attempts", "attempts")} AS response_rate_pct
FROM (SELECT r.arm, coalesce(a.channel = r.strategy_channel, false) AS channel_match,
             coalesce(({_HOUR_WINDOW}) = r.strategy_window, false) AS window_match,
             coalesce(a.offer_type = r.strategy_offer, false) AS offer_match,
             count(*) AS attempts, count(*) FILTER (a.responded) AS responded_attempts
      FROM acc a JOIN res r USING (SK_ID_CURR) WHERE r.arm IS NOT NULL GROUP BY ALL)""")
    q["recovery_attribution"] = _with(accepted_ctes() + "," + latest_payments_ctes() + """,
credit AS (SELECT p.payment_id, p.amount, arg_max(a.attempt_id, (a.attempted_at, a.attempt_id)) AS attempt_id
           FROM pay p LEFT JOIN acc a ON a.SK_ID_CURR = p.SK_ID_CURR AND a.attempted_at <= p.paid_at
           WHERE p.status = 'SETTLED' AND p.amount > 0 GROUP BY ALL),
parts AS (SELECT channel, offer_type, 1 AS attempts, 0 AS payments, 0.0::DOUBLE AS amount FROM acc
          UNION ALL SELECT a.channel, a.offer_type, 0, 1, c.amount FROM credit c LEFT JOIN acc a USING (attempt_id)
          UNION ALL SELECT NULL, NULL, 0, 0, 0.0)""", f"""
SELECT *, {_rnd("recovered_amount / nullif(attempts, 0)", 2)} AS recovery_per_contact
FROM (SELECT channel, offer_type, sum(attempts)::BIGINT AS attempts, sum(payments)::BIGINT AS payments,
             sum(amount) AS recovered_amount FROM parts GROUP BY channel, offer_type)""")
    q["payment_method_mix"] = _with(results_ctes() + "," + latest_payments_ctes(), f"""
SELECT *, {pct("recovered_amount", "sum(recovered_amount) OVER (PARTITION BY arm)")} AS share_pct
FROM (SELECT arm, upper(trim(method)) AS method, count(*) AS payments, count(DISTINCT SK_ID_CURR) AS borrowers,
             sum(amount) AS recovered_amount
      FROM pay JOIN res USING (SK_ID_CURR) WHERE status = 'SETTLED' AND amount > 0 GROUP BY 1, 2)""")
    q["reversal_rate_by_method"] = _with(latest_payments_ctes(), f"""
SELECT *, {pct("reversed_payments", "settled_payments")} AS reversal_rate_pct
FROM (SELECT paid_at::DATE AS paid_date, upper(trim(method)) AS method, count(*) AS settled_payments,
             count(*) FILTER (status = 'REVERSED') AS reversed_payments
      FROM pay WHERE payment_id IN (SELECT payment_id FROM payments WHERE status = 'SETTLED') GROUP BY 1, 2)""")
    q["response_by_attempt_number"] = _with(accepted_ctes() + """,
num AS (SELECT *, row_number() OVER w AS n, count(*) FILTER (responded) OVER (w ROWS UNBOUNDED PRECEDING) AS r
        FROM acc WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY attempted_at, attempt_id))""", f"""
SELECT *, {pct("responded", "attempts")} AS response_rate_pct
FROM (SELECT least(n, 10)::INT AS attempt_number, count(*) AS attempts, count(*) FILTER (responded) AS responded,
             count(*) FILTER (responded AND r = 1) AS first_responses FROM num GROUP BY 1)""")
    q["recovery_significance"] = _with(observed_ctes(), """
SELECT *, difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high,
       abs(difference) > 1.96 * std_error AS significant_at_95
FROM (SELECT c.n AS control_borrowers, t.n AS treatment_borrowers, c.m AS control_mean, t.m AS treatment_mean,
             t.m - c.m AS difference, sqrt(c.v / c.n + t.v / t.n) AS std_error
      FROM (SELECT count(*) AS n, avg(amount_recovered) AS m, var_samp(amount_recovered) AS v FROM obs WHERE arm = 'Control') c,
           (SELECT count(*) AS n, avg(amount_recovered) AS m, var_samp(amount_recovered) AS v FROM obs WHERE arm = 'Treatment') t)""")


def _more_reference_queries(q: dict[str, str]) -> None:
    _collections_queries(q)
    q["applications_quality_report"] = "\nUNION ALL\n".join(
        _quality_select(c) for c in _APP_COLS + ["loaded_at"])
    q["applications_column_profile"] = _with(current_applications_ctes(), "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min_value,
       median({c})::DOUBLE AS median, max({c})::DOUBLE AS max_value FROM cur""" for c in _NUMERIC_PROFILE))
    q["cutoff_calibration"] = _with(profiles_ctes() + """,
s AS (SELECT ext_score_avg AS v, row_number() OVER (ORDER BY ext_score_avg) AS r
      FROM cln WHERE ext_score_avg IS NOT NULL),
cnt AS (SELECT count(*) AS n FROM s),
cuts AS (SELECT (SELECT v FROM s, cnt WHERE r = floor(cnt.n * 0.3) + 1) AS hi,
                (SELECT v FROM s, cnt WHERE r = cnt.n - floor(cnt.n * 0.3) + 1) AS lo)""", """
SELECT lo AS low_min_ext_score, hi AS high_max_ext_score,
       (SELECT count(*) FROM cln WHERE ext_score_avg >= lo)::BIGINT AS low_borrowers,
       (SELECT count(*) FROM cln WHERE ext_score_avg < hi)::BIGINT AS high_borrowers
FROM cuts""")
    res = results_ctes()
    covs = ["age_years", "AMT_CREDIT", "AMT_INCOME_TOTAL", "ext_score_avg", "dti"]
    q["covariate_balance"] = _with(res, "\nUNION ALL\n".join(f"""
SELECT '{c}' AS covariate, cm AS control_mean, tm AS treatment_mean,
       CASE WHEN cn >= 2 AND tn >= 2 AND sqrt((cv + tv) / 2) <> 0 THEN (tm - cm) / sqrt((cv + tv) / 2) END AS std_diff
FROM (SELECT avg(x) FILTER (WHERE arm = 'Control') AS cm, avg(x) FILTER (WHERE arm = 'Treatment') AS tm,
             var_samp(x) FILTER (WHERE arm = 'Control') AS cv, var_samp(x) FILTER (WHERE arm = 'Treatment') AS tv,
             count(x) FILTER (WHERE arm = 'Control') AS cn, count(x) FILTER (WHERE arm = 'Treatment') AS tn
      FROM (SELECT arm, CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END AS x FROM res))""" for c in covs))
    q["sequential_readout"] = _with(res + "," + accepted_ctes() + """,
days AS (SELECT unnest(generate_series(min(CAST(attempted_at AS DATE)), max(CAST(attempted_at AS DATE)),
                                       INTERVAL 1 DAY))::DATE AS day FROM acc),
firstr AS (SELECT SK_ID_CURR, min(CAST(attempted_at AS DATE)) AS d FROM acc WHERE responded GROUP BY SK_ID_CURR),
sizes AS (SELECT count(*) FILTER (WHERE arm = 'Control') AS cb, count(*) FILTER (WHERE arm = 'Treatment') AS tb
          FROM res),
cum AS (SELECT day,
          (SELECT count(*) FROM firstr f JOIN res r USING (SK_ID_CURR) WHERE r.arm = 'Control' AND f.d <= day) AS cr,
          (SELECT count(*) FROM firstr f JOIN res r USING (SK_ID_CURR) WHERE r.arm = 'Treatment' AND f.d <= day) AS tr
        FROM days)""", f"""
SELECT day, cb::BIGINT AS control_borrowers, tb::BIGINT AS treatment_borrowers, cr::BIGINT AS control_responded,
       tr::BIGINT AS treatment_responded, {_rnd('chi2', 4)} AS chi2_statistic,
       {_rnd(_erfc('sqrt(chi2 / 2)'), 6)} AS p_value
FROM (SELECT *, {_chi2('cr', 'cb - cr', 'tr', 'tb - tr')} AS chi2 FROM cum, sizes)
ORDER BY day""")
    q["offers_from_rule_table"] = _with(profiles_ctes() + """,
rules AS (SELECT *,
    CASE lower(trim(dpd_bucket)) WHEN 'current' THEN 'Current' WHEN 'dpd_1_30' THEN 'DPD_1_30'
      WHEN 'dpd_31_60' THEN 'DPD_31_60' WHEN 'dpd_61_90' THEN 'DPD_61_90' END AS b,
    CASE lower(trim(risk_tier)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS t
  FROM offer_rules WHERE rule_set = (SELECT min(rule_set) FROM offer_rules)),
cell AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY b, t ORDER BY updated_at DESC, rule_id DESC) AS rn
                        FROM rules WHERE b IS NOT NULL AND t IS NOT NULL AND offer_type IS NOT NULL) WHERE rn = 1)""",
        """
SELECT p.SK_ID_CURR, p.dpd_bucket, p.risk_tier, coalesce(c.offer_type, 'Payment Reminder') AS offer_type,
       coalesce(c.discount_pct, 0)::INT AS discount_pct, coalesce(c.urgency_flag, false) AS urgency_flag
FROM prof p LEFT JOIN cell c ON p.dpd_bucket = c.b AND p.risk_tier = c.t""")
    q["applications_incremental_profiles"] = q["borrower_profiles"]
    q["borrower_segment_history"] = _with(profiles_ctes(source="vers") + f""",
{_MATRIX},
lab0 AS (SELECT p.SK_ID_CURR, p.loaded_at, p.dpd_bucket, p.risk_tier,
                coalesce(m.m_offer, 'Payment Reminder') AS offer_type
         FROM prof p LEFT JOIN matrix m ON p.dpd_bucket = m.dpd_bucket AND p.risk_tier = m.risk_tier),
lab AS (SELECT *,
          CASE WHEN lag(loaded_at) OVER w IS NOT NULL
                AND lag(dpd_bucket) OVER w IS NOT DISTINCT FROM dpd_bucket
                AND lag(risk_tier) OVER w IS NOT DISTINCT FROM risk_tier
                AND lag(offer_type) OVER w IS NOT DISTINCT FROM offer_type THEN 0 ELSE 1 END AS new_span
        FROM lab0 WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY loaded_at)),
spans AS (SELECT *, sum(new_span) OVER (PARTITION BY SK_ID_CURR ORDER BY loaded_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span FROM lab),
merged AS (SELECT SK_ID_CURR, span, min(loaded_at) AS valid_from, any_value(dpd_bucket) AS dpd_bucket,
                  any_value(risk_tier) AS risk_tier, any_value(offer_type) AS offer_type
           FROM spans GROUP BY SK_ID_CURR, span)""", """
SELECT SK_ID_CURR, valid_from, lead(valid_from) OVER (PARTITION BY SK_ID_CURR ORDER BY valid_from) AS valid_to,
       dpd_bucket, risk_tier, offer_type,
       lead(valid_from) OVER (PARTITION BY SK_ID_CURR ORDER BY valid_from) IS NULL AS is_current
FROM merged""")
    _contact_history_queries(q)


def _contact_history_queries(q: dict[str, str]) -> None:
    rate = _rnd("responded::DOUBLE / attempts * 100", 2)
    counts = "count(*) AS attempts, count(*) FILTER (responded) AS responded"
    q["contact_fatigue"] = _with(accepted_ctes(), f"""
SELECT *, {rate} AS response_rate_pct
FROM (SELECT floor(datediff('microsecond', before, attempted_at) / 86400e6)::INT AS days_since_previous, {counts}
      FROM (SELECT *, lag(attempted_at) OVER (PARTITION BY SK_ID_CURR ORDER BY attempted_at, attempt_id) AS before FROM acc)
      GROUP BY days_since_previous)
ORDER BY days_since_previous NULLS FIRST""")
    q["contact_sessions"] = _with(accepted_ctes() + """,
timely AS (SELECT *, coalesce(attempted_at - lag(attempted_at) OVER (PARTITION BY SK_ID_CURR ORDER BY attempted_at) > INTERVAL 24 HOUR, true)::INT AS starts
           FROM acc WHERE ingested_at - attempted_at <= INTERVAL 48 HOUR),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY SK_ID_CURR ORDER BY attempted_at) AS session FROM timely)""", """
SELECT SK_ID_CURR, min(attempted_at) AS session_start, max(attempted_at) AS session_end, count(*) AS attempts,
       count(*) FILTER (responded) AS responded, count(DISTINCT channel)::INT AS channels
FROM numbered GROUP BY SK_ID_CURR, session""")
    q["response_by_segment_at_contact"] = _with(accepted_ctes() + f""",
history AS ({q["borrower_segment_history"]})""", f"""
SELECT *, {rate} AS response_rate_pct
FROM (SELECT h.dpd_bucket, h.risk_tier, {counts}
      FROM acc a LEFT JOIN history h ON a.SK_ID_CURR = h.SK_ID_CURR AND a.attempted_at >= h.valid_from
                                    AND (h.valid_to IS NULL OR a.attempted_at < h.valid_to)
      GROUP BY h.dpd_bucket, h.risk_tier)
ORDER BY dpd_bucket NULLS FIRST, risk_tier NULLS FIRST""")
    q["experiment_cube"] = _with(observed_ctes(), f"""
SELECT *, {_rnd("responded::DOUBLE / borrowers * 100", 2)} AS response_rate_pct, {_rnd("amount_recovered / borrowers", 2)} AS recovery_per_borrower
FROM (SELECT arm, dpd_bucket, risk_tier, preferred_channel, grouping(arm) = 1 AS all_arms, grouping(dpd_bucket) = 1 AS all_buckets,
             grouping(risk_tier) = 1 AS all_tiers, grouping(preferred_channel) = 1 AS all_channels, count(*) AS borrowers,
             sum(responded)::BIGINT AS responded, sum(amount_recovered) AS amount_recovered
      FROM obs GROUP BY CUBE (arm, dpd_bucket, risk_tier, preferred_channel))""")
    q["time_to_payment"] = _with(results_ctes() + "," + accepted_ctes() + "," + latest_payments_ctes() + """,
settled AS (SELECT SK_ID_CURR, paid_at FROM pay WHERE status = 'SETTLED' AND amount > 0),
started AS (SELECT SK_ID_CURR, min(attempted_at) AS start FROM acc GROUP BY SK_ID_CURR),
finish AS (SELECT greatest((SELECT max(attempted_at) FROM acc), (SELECT max(paid_at) FROM settled)) AS final),
followed AS (SELECT r.arm, s.start, (SELECT min(paid_at) FROM settled p WHERE p.SK_ID_CURR = s.SK_ID_CURR AND p.paid_at >= s.start) AS paid_at
             FROM res r JOIN started s USING (SK_ID_CURR) WHERE r.arm IS NOT NULL),
days AS (SELECT arm, paid_at IS NOT NULL AS paid,
                floor(datediff('microsecond', start, coalesce(paid_at, final)) / 86400e6)::INT AS day FROM followed, finish),
counted AS (SELECT arm, day, count(*) FILTER (paid) AS paid,
                   (SELECT count(*) FROM days d WHERE d.arm = days.arm AND d.day >= days.day) AS at_risk
            FROM days GROUP BY arm, day)""", """
SELECT arm, day, at_risk, paid, 1 - product(1 - paid / at_risk) OVER (PARTITION BY arm ORDER BY day) AS paid_share
FROM counted WHERE paid > 0 ORDER BY arm, day""")

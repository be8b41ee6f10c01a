-- Lift of Treatment over Control from whole-unit recovery and response rates in percent, to two decimals.
-- One pass over the results; no row when an arm has no borrower.
SELECT
  rint((treated_rate - control_rate) * 100) / 100 AS response_rate_lift_pp,
  rint(try_divide(treated_recovery - control_recovery, control_recovery) * 100 * 100) / 100 AS recovery_lift_pct,
  treated_recovery - control_recovery AS incremental_recovery
FROM (
  SELECT
    rint(try_divide(SUM(IF(arm = 'Treatment', responded, 0)) * 100, COUNT_IF(arm = 'Treatment')) * 100) / 100 AS treated_rate,
    rint(try_divide(SUM(IF(arm = 'Control', responded, 0)) * 100, COUNT_IF(arm = 'Control')) * 100) / 100 AS control_rate,
    rint(CAST(SUM(IF(arm = 'Treatment', TRY_CAST(amount_recovered AS DECIMAL(24, 4)), NULL)) AS DOUBLE)) AS treated_recovery,
    rint(CAST(SUM(IF(arm = 'Control', TRY_CAST(amount_recovered AS DECIMAL(24, 4)), NULL)) AS DOUBLE)) AS control_recovery,
    COUNT_IF(arm = 'Treatment') AS treated,
    COUNT_IF(arm = 'Control') AS controls
  FROM {ab}
)
WHERE treated > 0 AND controls > 0

-- Per-arm borrowers, responders, response rate, whole-unit recovery and
-- recovery per borrower and per response.  A NULL arm is its own group.
-- Recovery per response is NULL for an arm without responders.
SELECT
  arm,
  COUNT(*) AS total_borrowers,
  CAST(SUM(responded) AS BIGINT) AS total_responded,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE)) AS total_recovered,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*) * 100) / 100 AS avg_recovery_per_borrower,
  rint(try_divide(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE), SUM(responded)) * 100) / 100 AS recovery_per_response
FROM {ab}
GROUP BY arm
ORDER BY arm ASC NULLS FIRST

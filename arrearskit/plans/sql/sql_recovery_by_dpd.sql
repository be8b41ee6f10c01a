-- Response and whole-unit recovery per arm and delinquency bucket.
SELECT
  arm,
  dpd_bucket,
  COUNT(*) AS borrowers,
  CAST(SUM(responded) AS BIGINT) AS responded,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE)) AS total_recovered,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*) * 100) / 100 AS avg_recovered_per_borrower
FROM {ab}
GROUP BY arm, dpd_bucket
ORDER BY dpd_bucket ASC NULLS FIRST, arm ASC NULLS FIRST

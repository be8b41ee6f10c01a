-- Response rate and whole-unit recovery per arm and risk tier, ordered by
-- tier as plain text, then arm.
SELECT
  arm,
  risk_tier,
  COUNT(*) AS borrowers,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE)) AS total_recovered
FROM {ab}
GROUP BY arm, risk_tier
ORDER BY risk_tier ASC NULLS FIRST, arm ASC NULLS FIRST

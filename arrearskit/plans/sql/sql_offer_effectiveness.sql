-- Response rate and recovery per borrower for each arm and offer.
SELECT
  arm,
  strategy_offer,
  COUNT(*) AS borrowers,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*) * 100) / 100 AS avg_recovery_per_borrower
FROM {ab}
GROUP BY arm, strategy_offer
ORDER BY arm ASC NULLS FIRST, avg_recovery_per_borrower DESC NULLS LAST,
         strategy_offer ASC NULLS FIRST

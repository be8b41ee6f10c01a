-- Treatment-arm response and recovery per channel, best response rate first.
SELECT
  strategy_channel,
  COUNT(*) AS borrowers,
  CAST(SUM(responded) AS BIGINT) AS responded,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE)) AS total_recovered,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*) * 100) / 100 AS recovery_per_contact
FROM {ab}
WHERE arm = 'Treatment'
GROUP BY strategy_channel
ORDER BY response_rate_pct DESC NULLS LAST, strategy_channel ASC NULLS FIRST

-- Treatment-arm response rate and recovery per contact for each contact window.
SELECT
  strategy_window,
  COUNT(*) AS borrowers,
  rint(SUM(responded) * 100 / COUNT(*) * 100) / 100 AS response_rate_pct,
  rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE) / COUNT(*) * 100) / 100 AS recovery_per_contact
FROM {ab}
WHERE arm = 'Treatment'
GROUP BY strategy_window
ORDER BY response_rate_pct DESC NULLS LAST, strategy_window ASC NULLS FIRST

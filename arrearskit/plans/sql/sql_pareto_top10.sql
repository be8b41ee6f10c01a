-- The ten Treatment segments recovering most.  Shares come from whole-unit
-- totals, and the running share adds the unrounded shares.
WITH seg AS (
  SELECT
    dpd_bucket,
    risk_tier,
    COUNT(*) AS borrowers,
    rint(CAST(SUM(TRY_CAST(amount_recovered AS DECIMAL(24, 4))) AS DOUBLE)) AS total_recovered
  FROM {ab}
  WHERE arm = 'Treatment'
  GROUP BY dpd_bucket, risk_tier
),
grand AS (
  SELECT *, SUM(total_recovered) OVER () AS g FROM seg
)
SELECT
  dpd_bucket,
  risk_tier,
  borrowers,
  total_recovered,
  rint(try_divide(total_recovered * 100, g) * 100) / 100 AS share_pct,
  rint(SUM(try_divide(total_recovered * 100, g)) OVER (
         ORDER BY total_recovered DESC NULLS LAST, dpd_bucket ASC NULLS FIRST,
                  risk_tier ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100) / 100 AS cumulative_pct
FROM grand
ORDER BY total_recovered DESC NULLS LAST, dpd_bucket ASC NULLS FIRST, risk_tier ASC NULLS FIRST
LIMIT 10

-- uses: report
SELECT trade_month, CAST(round_even(SUM(gross_volume_usd), 0) AS DOUBLE) AS gross,
       round_even(SUM(budget_gross_volume_usd), 0) AS budget
FROM report
GROUP BY trade_month

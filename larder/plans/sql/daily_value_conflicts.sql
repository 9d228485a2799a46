-- uses: long_table
SELECT row_seq, fdc_id, nutrient_id, amount, percent_daily_value,
       quantile_disc(amount * 100 / percent_daily_value, 0.5) OVER (PARTITION BY nutrient_id) AS daily_value,
       amount * 100 / daily_value AS expected_percent
FROM long_table WHERE amount > 0 AND percent_daily_value > 0 AND nutrient_id IS NOT NULL
QUALIFY percent_daily_value > 2 * expected_percent + 1 OR expected_percent > 2 * percent_daily_value + 1

SELECT
    column_name,
    count(number) AS value_count,
    min(number) AS min_value,
    max(number) AS max_value,
    sum(number)::DECIMAL(22, 2) AS total,
    sum(cents) / (count(cents) * 100) AS avg_value,
    -- Whole-number sums, since stddev_samp loses digits that depend on the order of the rows.
    sqrt(
        (value_count * sum(cents * cents) - sum(cents) * sum(cents))
            / nullif(value_count * (value_count - 1), 0)
    ) / 100 AS stddev_value,
    quantile_cont(cents, 0.25) / 100 AS p25,
    quantile_cont(cents, 0.5) / 100 AS median,
    quantile_cont(cents, 0.75) / 100 AS p75
FROM (SELECT *, (number * 100)::HUGEINT AS cents FROM numeric_values)
GROUP BY column_name

-- uses: positive_values
WITH scaled AS (
    SELECT date, measure_name, if(is_rate, value, value / coalesce(nullif(population, 0), 1) * 1e6) AS v
    FROM positive_values
    WHERE date IN (FROM study_dates)
), ranged AS (
    SELECT *, min(v) OVER w AS lo, max(v) OVER w AS hi FROM scaled WINDOW w AS (PARTITION BY date, measure_name)
), binned AS (
    SELECT *, if(lo = hi, 1, least(50, floor(50 * (v - lo) / (hi - lo)) + 1))::INT AS bin FROM ranged
)
SELECT date, measure_name, bin, count(*) AS n,
       lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high
FROM binned
GROUP BY date, measure_name, bin, lo, hi

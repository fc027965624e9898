-- uses: item_digits, variable_gates
WITH counted AS (
    SELECT survey_name, variable_name, responsible, digit, count(*) AS n_items,
           count(*) FILTER (first_digit > 0) AS n_digits, count(*) FILTER (first_digit = digit) AS own
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM item_digits)
    SEMI JOIN (SELECT * FROM variable_gates WHERE passes_frequency AND passes_magnitude)
        USING (survey_name, variable_name)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(own) OVER (PARTITION BY survey_name, variable_name) - n_digits AS other_digits,
           own / nullif(n_digits, 0) AS p,
           (sum(own) OVER (PARTITION BY survey_name, variable_name, digit) - own)
               / nullif(other_digits, 0) AS q
    FROM counted
), distances AS (
    SELECT survey_name, variable_name, responsible, n_items, n_digits,
           CASE WHEN n_digits >= 50 AND min(other_digits) >= 50 THEN sqrt(greatest(sum(
               if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)
           ), 0) / 2) END AS js_distance
    FROM shares
    GROUP BY survey_name, variable_name, responsible, n_items, n_digits
)
SELECT *, js_distance > 1.5 * median(js_distance) OVER (PARTITION BY survey_name, variable_name)
          AS is_flagged
FROM distances

-- uses: item_digits, item_table
WITH wholes AS (
    SELECT d.*, CAST(split_part(value_text, '.', 1)[-1] AS INTEGER) AS units_digit
    FROM item_digits d JOIN item_table USING (interview__id, variable_name, roster_level)
    WHERE numeric_response <> 0
), digits AS (
    SELECT survey_name, variable_name, responsible, unnest(['first', 'last']) AS digit_kind,
           unnest([first_digit, units_digit]) AS own_digit
    FROM wholes
), counted AS (
    SELECT survey_name, variable_name, responsible, digit_kind, CAST(digit AS INTEGER) AS digit,
           count(*) FILTER (own_digit = digit) AS n_items
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM digits)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(n_items) OVER kind >= 50 THEN n_items / sum(n_items) OVER kind
          END AS digit_share
FROM counted
WINDOW kind AS (PARTITION BY survey_name, variable_name, responsible, digit_kind)

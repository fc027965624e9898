-- uses: item_table
WITH items AS (
    SELECT * FROM item_table WHERE node_type = 'MultyOptionsQuestion'
), elements AS (
    SELECT survey_name, variable_name, responsible, unnest(value_list) AS element FROM items
), questions AS (
    SELECT survey_name, variable_name, count(DISTINCT element) AS kinds FROM elements GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY survey_name, variable_name, responsible) AS p
    FROM (SELECT *, count(*) AS n FROM elements GROUP BY ALL)
), spreads AS (
    SELECT survey_name, variable_name, responsible, CAST(sum(n) AS BIGINT) AS ticks,
           sum(-p * ln(p)) AS nats
    FROM shares
    GROUP BY ALL
), entropies AS (
    SELECT survey_name, variable_name, responsible, question_items,
           coalesce(ticks, 0) AS n_elements, coalesce(kinds, 0) AS n_values,
           CASE WHEN ticks >= 5 * kinds THEN if(kinds = 1, 0, nats / log2(kinds)) END AS entropy
    FROM (
        SELECT DISTINCT survey_name, variable_name, responsible,
               count(*) OVER (PARTITION BY survey_name, variable_name) AS question_items
        FROM items
    )
    LEFT JOIN questions USING (survey_name, variable_name)
    LEFT JOIN spreads USING (survey_name, variable_name, responsible)
)
SELECT * EXCLUDE (question_items),
       CASE WHEN question_items >= 100
            THEN entropy < median(entropy) OVER (PARTITION BY survey_name, variable_name) / 2
       END AS is_flagged
FROM entropies

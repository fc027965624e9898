-- uses: described_items, item_choices
WITH choices AS (
    SELECT 'code' AS kind, survey_name, variable_name, responsible, value_num AS choice
    FROM described_items
    WHERE is_plain_choice AND n_answers > 1
    UNION ALL
    SELECT 'position', survey_name, variable_name, responsible, answer_position FROM item_choices
), shares AS (
    SELECT DISTINCT *,
           count(*) OVER question AS question_items,
           count(DISTINCT choice) OVER question AS n_values,
           count(*) OVER interviewer AS n_items,
           count(*) OVER (PARTITION BY kind, survey_name, variable_name, responsible, choice)
               / count(*) OVER interviewer AS p
    FROM choices
    WHERE choice IS NOT NULL
    WINDOW question AS (PARTITION BY kind, survey_name, variable_name),
           interviewer AS (PARTITION BY kind, survey_name, variable_name, responsible)
), entropies AS (
    SELECT kind, survey_name, variable_name, responsible, question_items, n_items, n_values,
           CASE WHEN n_items < 10 * n_values THEN NULL WHEN n_values = 1 THEN 0
                ELSE sum(-p * ln(p)) / log2(n_values) END AS entropy
    FROM shares
    GROUP BY kind, survey_name, variable_name, responsible, question_items, n_items, n_values
)
SELECT * EXCLUDE (question_items),
       CASE WHEN question_items > 100 AND n_values >= 3
            THEN entropy < median(entropy) OVER (PARTITION BY kind, survey_name, variable_name) / 2
       END AS is_flagged
FROM entropies

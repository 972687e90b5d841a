-- The association rules between the categories of cases, from every subset of every case.
-- uses: parsed_offenses
WITH RECURSIVE held AS (
    SELECT DISTINCT case_number, offense_category FROM parsed_offenses
    WHERE case_number IS NOT NULL AND offense_category IS NOT NULL
),
subsets AS (
    SELECT case_number, [offense_category] AS members FROM held
    UNION ALL
    SELECT case_number, list_append(members, offense_category)
    FROM subsets JOIN held USING (case_number)
    WHERE offense_category > members[-1]
),
counted AS (SELECT members, count(*) AS cases FROM subsets GROUP BY ALL),
all_cases AS (SELECT count(DISTINCT case_number) AS n FROM held),
frequent AS (SELECT *, unnest(members) AS consequent FROM counted, all_cases WHERE cases >= 5 AND cases * 10000 >= n)
SELECT
    others.members AS antecedent,
    consequent,
    frequent.cases AS case_count,
    frequent.cases / others.cases AS confidence,
    frequent.cases / others.cases * n / alone.cases AS lift
FROM frequent
JOIN counted others ON others.members = [member FOR member IN frequent.members IF member != consequent]
JOIN counted alone ON alone.members = [consequent]

WITH RECURSIVE spellings AS (
    SELECT lower(description) AS spelling, count(*) AS uses
    FROM (
        SELECT description FROM a_budgets
        UNION ALL SELECT purchase_item FROM job_costs
        UNION ALL SELECT cost_description FROM revision_details
    )
    WHERE description IS NOT NULL
    GROUP BY ALL
),
-- Two texts are one edit apart when they agree before and after a gap of at most one letter.
gaps AS (
    SELECT spelling, cut,
           md5(left(spelling, cut) || substr(spelling, cut + 1 + unnest([0, 1]))) AS around
    FROM (SELECT spelling, unnest(range(length(spelling) + 1)) AS cut FROM spellings)
    WHERE length(spelling) >= 5
),
links AS (
    SELECT DISTINCT one.spelling AS source, other.spelling AS target
    FROM gaps AS one
    JOIN gaps AS other USING (cut, around)
),
reaches (spelling, member) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT spelling, target FROM reaches JOIN links ON source = member
)
SELECT own.*,
       first(member ORDER BY other.uses DESC, member) AS standard,
       count(*) AS group_size
FROM spellings AS own
JOIN reaches USING (spelling)
JOIN spellings AS other ON other.spelling = member
GROUP BY ALL

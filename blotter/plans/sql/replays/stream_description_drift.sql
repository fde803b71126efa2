WITH winners AS (
    SELECT dimension, code, description, count(*) AS votes
    FROM reported_codes
    WHERE source = 'feed'
    GROUP BY dimension, code, description
    QUALIFY rank() OVER (
        PARTITION BY dimension, code ORDER BY votes DESC, description NULLS LAST) = 1
)
SELECT w.*, s.description AS stored_description,
       CASE WHEN stored_key IS NULL THEN 'new'
            WHEN w.description IS NOT DISTINCT FROM s.description THEN 'same'
            ELSE 'drifted' END AS state
FROM winners w LEFT JOIN first_stored_codes s USING (dimension, code)

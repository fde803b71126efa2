WITH votes AS (
    SELECT dimension, code, description, count(*) AS n
    FROM reported_codes WHERE source = 'feed' AND dr_no IS NOT NULL GROUP BY ALL
    UNION ALL SELECT *, 0 FROM unknown_codes
),
added AS (
    SELECT dimension, code, first(description ORDER BY n DESC, description NULLS LAST) AS winner,
           row_number() OVER (PARTITION BY dimension ORDER BY max(n) = 0, code) AS place
    FROM votes ANTI JOIN stored_codes USING (dimension, code)
    GROUP BY dimension, code
)
SELECT dimension, code, stored_key, stored_key AS member_key, description FROM stored_codes
UNION ALL
SELECT dimension, code, NULL, place + greatest(highest, 0), winner
FROM added
LEFT JOIN (SELECT dimension, max(stored_key) AS highest FROM stored_codes GROUP BY ALL)
    USING (dimension)

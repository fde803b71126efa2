WITH counts AS (
    SELECT division, offence_code, count(*) AS n
    FROM incidents WHERE division IS NOT NULL GROUP BY ALL
)
SELECT division,
       (row_number() OVER (PARTITION BY division ORDER BY n DESC, code))::INT AS offence_rank,
       code AS crm_cd, description AS crm_cd_desc, n AS incidents,
       n / sum(n) OVER (PARTITION BY division) AS share,
       share / (sum(n) OVER (PARTITION BY code) / sum(n) OVER ()) AS concentration
FROM counts JOIN coded_members ON dimension = 'crime' AND code = offence_code
QUALIFY offence_rank <= 5

WITH offences AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT dr_no, unnest(list_distinct([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4])) AS code
          FROM incidents)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS incidents, a.n AS incidents_a,
       b.n AS incidents_b,
       count(*) * (SELECT count(DISTINCT dr_no) FROM offences) / (a.n * b.n) AS lift
FROM offences a JOIN offences b ON a.dr_no = b.dr_no AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n

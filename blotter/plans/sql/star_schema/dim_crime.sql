SELECT row_number() OVER (ORDER BY is_added, code) AS crime_key, code AS crm_cd,
       description AS crm_cd_desc
FROM coded_members
WHERE dimension = 'crime'

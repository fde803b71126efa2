SELECT row_number() OVER (ORDER BY is_added, code) AS premis_key, code AS premis_cd,
       description AS premis_desc
FROM coded_members
WHERE dimension = 'premis'

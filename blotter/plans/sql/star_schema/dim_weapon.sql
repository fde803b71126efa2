SELECT row_number() OVER (ORDER BY is_added, code) AS weapon_key, code AS weapon_used_cd,
       description AS weapon_desc
FROM coded_members
WHERE dimension = 'weapon'

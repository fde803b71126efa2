SELECT load_seq, dr_no, weapon_used_cd, weapon_desc
FROM raw_incidents
WHERE weapon_used_cd IS NOT NULL

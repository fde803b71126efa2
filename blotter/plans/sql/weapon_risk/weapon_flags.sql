SELECT dr_no, weapon_code AS weapon_used_cd, weapon AS weapon_desc, flag_by_desc, flag_by_code
FROM described_incidents

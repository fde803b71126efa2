SELECT dr_no, weapon_used_cd, (coalesce(weapon_used_cd, -1) <> -1)::INT AS flag_by_code
FROM stored_view

SELECT dr_no, date_occ, area_name, crm_cd_desc, premis_desc, weapon_desc, status,
       vict_age, vict_sex, lat, lon
FROM stored_view

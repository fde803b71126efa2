SELECT dr_no, weapon AS weapon_desc, flag_by_desc FROM stored_incidents

SELECT dr_no, premise, division, premise_incidents, division_incidents FROM high_volume_incidents

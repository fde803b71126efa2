SELECT DISTINCT load_seq, fault, dr_no, fault IN ('no_dr_no', 'bad_date') AS severe
FROM (
    SELECT load_seq, dr_no,
           dr_no IS NULL AS no_dr_no,
           date_occ IS NULL AS no_date,
           date_occ IS NOT NULL AND occurred IS NULL AS bad_date,
           division IS NULL AS incomplete_area,
           crm_cd IS NULL AS no_offence,
           premis_cd IS NULL AS no_premise,
           status IS NULL AS no_status,
           age_group_key = 8 AS unknown_age
    FROM feed_rows
) UNPIVOT (applies FOR fault IN (
    no_dr_no, no_date, bad_date, incomplete_area, no_offence, no_premise, no_status, unknown_age))
WHERE applies

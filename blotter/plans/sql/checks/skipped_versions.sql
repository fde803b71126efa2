WITH cells AS (
    FROM (SELECT load_seq, COLUMNS(* EXCLUDE (load_seq))::VARCHAR FROM raw_incidents
          QUALIFY count(*) OVER (PARTITION BY dr_no) > 1)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_seq))))
),
places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE raw_incidents)),
compared AS (
    SELECT DISTINCT r.load_seq, r.dr_no, i.load_seq AS kept_load_seq, own.column_name, place,
           own.cell IS DISTINCT FROM kept.cell AS differs
    FROM raw_incidents r
    JOIN incidents i ON i.dr_no = r.dr_no AND i.load_seq <> r.load_seq
    JOIN cells own ON own.load_seq = r.load_seq
    JOIN cells kept ON kept.load_seq = i.load_seq AND kept.column_name = own.column_name
    JOIN places ON places.column_name = own.column_name
)
SELECT load_seq, dr_no, kept_load_seq,
       coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (differs), '')
           AS changed_columns,
       (count(*) FILTER (differs))::INT AS changed_count
FROM compared
GROUP BY load_seq, dr_no, kept_load_seq

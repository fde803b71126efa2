SELECT weapon_code AS weapon_used_cd, weapon AS weapon_desc, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM described_incidents
GROUP BY weapon_code, weapon

SELECT station_id, upper(trim(code_station)) AS code_station,
  CASE WHEN upper(trim(code_station)) LIKE '%HAO%' THEN 'Haouz'
       WHEN upper(trim(code_station)) LIKE '%GHA%' THEN 'Gharb' ELSE 'Souss-Massa' END AS zone_geo
FROM reg_latest
WHERE upper(trim(code_station)) LIKE '%HAO%' OR upper(trim(code_station)) LIKE '%GHA%'
   OR upper(trim(code_station)) LIKE '%SOU%'

SELECT n.station_code AS station_id, n.notif_date AS obs_date, n.precip_mm AS rain_notified,
  o.precipitations_jour AS rain_observed,
  CASE WHEN o.station_id IS NULL THEN 'no_observation'
       WHEN n.precip_mm IS NULL OR o.precipitations_jour IS NULL THEN 'unknown'
       WHEN abs(round(n.precip_mm * 100) - round(o.precipitations_jour * 100)) <= 100 THEN 'agree'
       ELSE 'disagree' END AS status
FROM notif n LEFT JOIN obs o ON o.station_id = n.station_code AND o.obs_date = n.notif_date
